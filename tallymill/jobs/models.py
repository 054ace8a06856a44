"""Jobs that train and save models, and run batch scoring with them."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tallymill.models import cancellations, segments
from tallymill.operators.sampling import DEFAULT_SEED
from tallymill.sources.files import check_output, output_folder
from tallymill.sources.tables import write_table


def train_cancellation_model(
    visit_lines: DataFrame, model: str, *, before: str, replace: bool = False
) -> None:
    """Train a booking cancellation model on visits before a cutoff date, and save it."""
    with output_folder(visit_lines.sparkSession, model, replace) as model_dir:
        cancellations.fit_model(visit_lines, before).save(model_dir)


def score_cancellations(
    visit_lines: DataFrame,
    model: str,
    output: str,
    *,
    since: str,
    replace: bool = False,
) -> DataFrame:
    """Write the saved model's cancellation probability for each visit on or after a date."""
    check_output(visit_lines.sparkSession, output, replace)
    return write_table(
        cancellations.score(visit_lines, PipelineModel.load(model), since),
        output,
        replace,
    )


def segment_visitors(
    visit_lines: DataFrame,
    output: str,
    *,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    replace: bool = False,
) -> DataFrame:
    """Cluster visitors into segments by their behavioural features.

    Writes segment assignments to the visitors table, and each segment's size and mean feature
    values to the profiles table. Returns the visitors table.
    """
    check_output(visit_lines.sparkSession, output, replace)
    assignments = segments.segment_visitors(visit_lines, k, seed=seed)
    stored_assignments = write_table(assignments, f"{output}/visitors", replace)
    write_table(
        segments.segment_profiles(stored_assignments), f"{output}/profiles", replace
    )
    return stored_assignments
