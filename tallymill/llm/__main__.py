"""Command-line entry point: ``python -m tallymill.llm <report> <data_dir> <output>``."""

import argparse

from tallymill.llm.queries import REPORTS
from tallymill.session import build_session
from tallymill.sources.files import check_output
from tallymill.sources.scratch import release_all
from tallymill.sources.tables import write_table


def main() -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="tallymill.llm", description="Write a corpus report as Parquet."
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and pages.parquet",
    )
    parser.add_argument("output", help="folder to write to")
    parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the output, keeping the earlier one beside it",
    )
    args = parser.parse_args()
    with build_session(f"tallymill {args.report}") as spark:
        try:
            check_output(spark, args.output, args.replace)
            write_table(
                reports[args.report](spark, args.data_dir), args.output, args.replace
            )
        finally:
            release_all(spark)


if __name__ == "__main__":
    main()
