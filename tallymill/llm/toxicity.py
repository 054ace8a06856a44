"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The model and its lexicon are learnt from labelled texts, so it can be trained on any language.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tallymill.llm.rows import bounded_sample, temp_column_name
from tallymill.llm.text import coalesce_empty, apply_text_udf
from tallymill.llm.toxicity_features import WEAK, terms_in_context, text_features
from tallymill.operators.joins import repartition_by_keys
from tallymill.sources.files import output_folder
from tallymill.sources.scratch import materialize, short_lived

# The toxic-to-clean frequency ratio at which a term has strength 0.5, before smoothing.
_MIN_LIFT = 10
# Smoothing pseudocount of clean occurrences, which keeps the strength of rare terms low.
_UNCERTAINTY_PENALTY = 2
_CALIBRATION_FOLDS = 4
# Weight of the raw probability in the final score, used to break ties after calibration.
_TIE_BREAK = 0.001
_LEXICON_SCHEMA = "is_stem boolean, term binary, strength double"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The model is fitted on a seeded sample of at most ``max_examples`` labelled documents.

    The lexicon is limited to the ``max_terms`` strongest words and stems.
    """

    max_examples: int = 10_000
    max_terms: int = 50_000
    trees: int = 12
    depth: int = 3
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity lexicon and a pipeline of gradient-boosted trees followed by isotonic calibration.

    If the training data lacks either class, ``stages`` is None and every text scores ``base_rate``.
    """

    lexicon: Sequence[tuple[bool, bytes, float]]
    stages: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit a model on the ``docs`` that have a ``doc_id, toxic`` row in ``labels``.

        Labels other than 0 and 1 are ignored, as are null ids. Texts are deduplicated, and a text
        with conflicting labels is treated as toxic.
        """
        with short_lived(docs.sparkSession):
            examples = materialize(_sample_training_examples(docs, labels, settings))
            counts = {
                (row[0], row[1]): row[2]
                for row in examples.groupBy("label", "calibrates").count().collect()
            }
            n_clean, n_toxic = (
                counts.get((label, False), 0) + counts.get((label, True), 0)
                for label in (0, 1)
            )
            if not n_clean or not n_toxic:
                return cls([], None, float(n_toxic > 0))
            terms = _learn_lexicon(examples, n_toxic / n_clean, settings.max_terms)
            features = (
                materialize(_training_features(examples, terms))
                .coalesce(1)
                .sortWithinPartitions("ticket")
            )
            features = features.withColumn("features", array_to_vector("features"))
            # If either split lacks a class, use all examples for both training and calibration.
            can_split = len(counts) == 4
            gbt = GBTClassifier(
                maxIter=settings.trees,
                maxDepth=settings.depth,
                stepSize=0.3,
                maxBins=128,
                seed=settings.seed,
            )
            classifier = gbt.setCheckpointInterval(-1).fit(
                features.filter("NOT calibrates") if can_split else features
            )
            scored = classifier.transform(
                features.filter("calibrates") if can_split else features
            )
            calibrator = IsotonicRegression(
                featuresCol="probability", featureIndex=1
            ).fit(scored.drop("prediction"))
        lexicon = [
            (row.is_stem, bytes(row.term), row.strength)
            for row in terms
            if row.strength >= WEAK
        ]
        return cls(
            lexicon,
            PipelineModel([classifier, calibrator]),
            n_toxic / (n_toxic + n_clean),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        base_rate, has_stages = spark.read.parquet(f"{path}/summary").first()
        lexicon = [
            (row[0], bytes(row[1]), row[2])
            for row in spark.read.parquet(f"{path}/lexicon").collect()
        ]
        return cls(
            lexicon,
            PipelineModel.load(f"{path}/stages") if has_stages else None,
            base_rate,
        )

    def save(self, spark: SparkSession, path: str, replace: bool = False) -> None:
        with output_folder(spark, path, replace) as folder:
            spark.createDataFrame(self.lexicon, _LEXICON_SCHEMA).write.parquet(
                f"{folder}/lexicon"
            )
            if self.stages:
                self.stages.save(f"{folder}/stages")
            summary = [(self.base_rate, self.stages is not None)]
            spark.createDataFrame(
                summary, "base_rate double, has_stages boolean"
            ).write.parquet(f"{folder}/summary")

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the toxicity probability to ``docs`` as ``output_col``, using only the ``text`` column.

        Null text is treated as empty. Rows are scored independently, without a shuffle.
        """
        if not self.stages:
            return docs.withColumn(output_col, lit(self.base_rate))
        tables = _strength_tables(self.lexicon)
        features_col, raw_prob_col, calibrated_col = (
            temp_column_name() for _ in range(3)
        )
        features = apply_text_udf(
            lambda text: text_features(text, *tables), "array<double>", coalesce_empty()
        )
        classifier, calibrator = (stage.copy() for stage in self.stages.stages)
        classifier.setFeaturesCol(features_col).setProbabilityCol(
            raw_prob_col
        ).setRawPredictionCol("").setPredictionCol("")
        calibrator.setFeaturesCol(raw_prob_col).setPredictionCol(calibrated_col)
        scored = calibrator.transform(
            classifier.transform(
                docs.withColumn(features_col, array_to_vector(features))
            )
        )
        score = (1 - _TIE_BREAK) * col(calibrated_col) + _TIE_BREAK * vector_to_array(
            raw_prob_col
        )[1]
        return scored.withColumn(output_col, score).drop(
            features_col, raw_prob_col, calibrated_col
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        score_col = temp_column_name()
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return a training sample as ``text, label, ticket, calibrates``. Only the sampled ids are broadcast."""
    valid_labels = labels.filter(col("toxic").isin(0, 1) & isnotnull("doc_id"))
    sample_hash = xxhash64(lit(settings.seed), "doc_id", "toxic").alias("ticket")
    sampled_labels = bounded_sample(
        valid_labels.select("doc_id", "toxic", sample_hash), settings.max_examples
    )
    texts = docs.select("doc_id", coalesce_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.withColumn("ticket", xxhash64(lit(settings.seed), "text"))
    distinct = texts.groupBy("ticket", "text").agg(
        F.max("toxic").cast("int").alias("label")
    )
    return repartition_by_keys(distinct, "ticket").withColumn(
        "calibrates", pmod("ticket", lit(_CALIBRATION_FOLDS)) == 0
    )


def _learn_lexicon(examples: DataFrame, prior_odds: float, max_terms: int) -> list[Row]:
    """Return terms associated with toxicity, with overall and per-class leave-one-out strengths.

    Toxic occurrences are counted by distinct preceding word, so an incidental word in a toxic text
    with many near duplicates is counted roughly once.
    """
    schema = "words array<binary>, before_words array<bigint>, stems array<binary>, before_stems array<bigint>"
    extracted = examples.select(
        "label", apply_text_udf(terms_in_context, schema, col("text")).alias("found")
    )
    occurrences = extracted.select("label", "found.*").selectExpr(
        "label",
        "stack(2, false, words, before_words, true, stems, before_stems) AS (is_stem, term, before)",
    )
    counts = (
        occurrences.select("label", "is_stem", inline(arrays_zip("term", "before")))
        .groupBy("is_stem", "term")
        .agg(
            expr("count(DISTINCT if(label = 1, before, null)) AS toxic"),
            expr("count_if(label = 0) AS clean"),
        )
    )

    def compute_strength(n_toxic: Column, n_clean: Column) -> Column:
        return n_toxic / (
            n_toxic
            + _MIN_LIFT * prior_odds * greatest(n_clean, lit(0))
            + _UNCERTAINTY_PENALTY
        )

    n_toxic, n_clean = col("toxic"), col("clean")
    terms = counts.filter(n_toxic > 0).select(
        "is_stem",
        "term",
        compute_strength(n_toxic, n_clean).alias("strength"),
        compute_strength(n_toxic, n_clean - 1).alias("for_clean"),
        compute_strength(n_toxic - 1, n_clean).alias("for_toxic"),
    )
    return (
        terms.filter(col("for_clean") >= WEAK)
        .orderBy(desc("strength"), "is_stem", "term")
        .take(max_terms)
    )


def _training_features(examples: DataFrame, terms: list[Row]) -> DataFrame:
    """Compute training features from leave-one-out term strengths to avoid target leakage."""
    tables_by_label = [
        _strength_tables(
            [(row.is_stem, bytes(row.term), row[strength_col]) for row in terms]
        )
        for strength_col in ("for_clean", "for_toxic")
    ]
    features = apply_text_udf(
        lambda text, label: text_features(text, *tables_by_label[label]),
        "array<double>",
        col("text"),
        col("label"),
    )
    return examples.withColumn("features", features).drop("text")


def _strength_tables(
    lexicon: Sequence[tuple[bool, bytes, float]],
) -> list[dict[bytes, float]]:
    return [
        {
            term: strength
            for is_stem, term, strength in lexicon
            if is_stem == is_stem_table and strength >= WEAK
        }
        for is_stem_table in (False, True)
    ]
