"""Command-line interface: ``python -m tallymill <command> ...``.

Each command's arguments are derived from the signature of its function or streaming job class.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.times import REPORT_FORMATS
from tallymill.jobs import (
    batches,
    imports,
    links,
    loads,
    merges,
    models,
    pages,
    privacy,
    titles,
    visits,
)
from tallymill.plans.catalog import REPORTS
from tallymill.session import build_session
from tallymill.sources.files import check_output
from tallymill.sources.scratch import release_all
from tallymill.sources.tables import read_table, write_table
from tallymill.streaming import links as link_streams
from tallymill.streaming import titles as title_streams
from tallymill.streaming import visits as visit_streams

log = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, name: str, data_dir: str, output: str, *, replace: bool = False
) -> None:
    """Run a ready-made report over a folder of tables and write it as Parquet."""
    check_output(spark, output, replace)
    write_table(REPORTS[name](spark, data_dir), output, replace)


COMMANDS: dict[str, Callable] = {
    "word-count": titles.word_count,
    "top-words": titles.top_words,
    "top-word-stats": titles.top_word_stats,
    "top-words-from-counts": titles.top_words_from_counts,
    "sorted-vocabulary": titles.sorted_vocabulary,
    "orphan-pages": links.orphan_pages,
    "top-links": links.top_links,
    "league-rank": links.league_rank,
    "audit-league": links.audit_league,
    "backlink-lines": links.backlink_lines,
    "visit-sample": visits.visit_sample,
    "top-visitor-pairs": visits.top_visitor_pairs,
    "visitor-stats": visits.visitor_stats,
    "title-and-link-batch": batches.title_and_link_batch,
    "visitor-log-batch": batches.visitor_log_batch,
    "import-text": imports.import_text,
    "load-link-edges": loads.load_link_edges,
    "load-visit-table": loads.load_visit_table,
    "load-visitor-sketches": loads.load_visitor_sketches,
    "write-rejected-lines": loads.write_rejected_lines,
    "write-word-index": loads.write_word_index,
    "write-autocomplete": pages.write_autocomplete,
    "merge-duplicate-pages": pages.merge_duplicate_pages,
    "merge-count-files": merges.merge_count_files,
    "merge-titles": merges.merge_titles,
    "merge-crawl": merges.merge_crawl,
    "merge-refetches": merges.merge_refetches,
    "merge-link-history": merges.merge_link_history,
    "write-links-as-of": merges.write_links_as_of,
    "merge-visit-corrections": merges.merge_visit_corrections,
    "merge-visitor-stats": merges.merge_visitor_stats,
    "release-visit-log": privacy.release_visit_log,
    "purge-visitors": privacy.purge_visitors,
    "train-cancellation-model": models.train_cancellation_model,
    "score-cancellations": models.score_cancellations,
    "segment-visitors": models.segment_visitors,
    "stream-word-count": title_streams.WordCountStream,
    "stream-orphan-pages": link_streams.OrphanPagesStream,
    "stream-league-rank": link_streams.LeagueRankStream,
    "stream-recrawl-in-links": link_streams.RecrawlInLinksStream,
    "stream-visit-load": visit_streams.VisitLoadStream,
    "stream-visit-sample": visit_streams.VisitSampleStream,
    "stream-top-visitor-pairs": visit_streams.TopVisitorPairsStream,
    "stream-hourly-visits": visit_streams.HourlyVisitsStream,
    "stream-visitor-episodes": visit_streams.VisitorEpisodesStream,
    "report": write_report,
}

_HELP = {
    "titles": "text file or folder with one title per line",
    "links": "text file or folder of 'source: target target ...' lines",
    "log": "text file or folder of comma-separated visit records",
    "counts": "text file or folder of word<TAB>count lines",
    "league": "text file with one page id per line",
    "delimiters": "text file whose characters separate words, instead of the built-in ones",
    "stop_words": "text file with one word per line, instead of the built-in list",
    "data_dir": "folder with the <table>.parquet inputs",
    "name": "one of: %(choices)s",
    "output": "folder to write to",
    "store": "folder of the stored tables, the same for every run",
    "model": "folder of the stored model",
    "batch": "name of this batch; a name that was applied before is not applied again",
    "before": "learn from visits before this date, yyyy-mm-dd",
    "since": "score visits from this date on, yyyy-mm-dd",
    "time": "the time to read the links as of, yyyy-mm-dd hh:mm",
    "cut_off": "erase visitors whose visits are all before this date, yyyy-mm-dd",
    "secret_file": "file with the secret that the pseudonyms depend on",
    "k": "number of segments",
    "replace": "replace an existing output folder, keeping the earlier one beside it",
    "strict": "fail on a bad page id instead of skipping its line",
    "only": "run only the job of this name, such as top_links",
    "n": "length of the top list",
    "block_size": "most page ids in one row",
    "percentage": "share of the valid records to draw, 0 to 100",
    "seed": "the same seed draws the same records",
    "size": "records in the sample",
    "keep_spaces": "keep the spaces in names and other fields",
    "time_mode": "legacy swaps hour and minute, as earlier reports did",
    "gap_hours": "longest pause within an episode",
}
_CHOICES = {"time_mode": list(REPORT_FORMATS), "name": list(REPORTS)}


def _is_dataframe_param(parameter: inspect.Parameter) -> bool:
    return DataFrame in (parameter.annotation, *get_args(parameter.annotation))


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    help_text = (
        f"Parquet table of {name}" if _is_dataframe_param(parameter) else _HELP[name]
    )
    flag = "--" + name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(
            name, metavar=name, choices=_CHOICES.get(name), help=help_text
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is parameter.empty:
        parser.add_argument(flag, required=True, help=help_text)
    else:
        help_text += "" if default is None else " (default: %(default)s)"
        arg_type = int if parameter.annotation is int else str
        parser.add_argument(
            flag,
            type=arg_type,
            default=default,
            choices=_CHOICES.get(name),
            help=help_text,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Title, link and visit jobs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if inspect.isclass(handler):
            subparser.add_argument(
                "arrivals", help=f"folder in which {handler.source} files arrive"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="most files in one batch"
            )
            subparser.add_argument(
                "--every", help="keep running at an interval such as '1 minute'"
            )
            subparser.add_argument(
                "--max-file-age",
                help="forget files this much older than the newest, such as 90d",
            )
            formats = handler.formats
            subparser.add_argument(
                "--format", choices=formats, default=formats[0], help="of the files"
            )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name != "spark":
                _add_argument(subparser, parameter)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status."""
    handler = COMMANDS[args.command]
    try:
        kwargs = {}
        for name, parameter in inspect.signature(handler).parameters.items():
            value = spark if name == "spark" else getattr(args, name)
            kwargs[name] = (
                read_table(spark, value, name)
                if value and _is_dataframe_param(parameter)
                else value
            )
        job = handler(**kwargs)
        if inspect.isclass(handler):
            stream_options = (
                args.files_per_batch,
                args.every,
                args.format,
                args.max_file_age,
            )
            job.start(args.arrivals, *stream_options).awaitTermination()
    except (ValueError, OSError, PySparkException, Py4JJavaError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(f"tallymill {args.command}")
    try:
        return run(spark, args)
    finally:
        release_all(spark)
        spark.stop()
