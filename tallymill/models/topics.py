"""Topic modelling on the words of page titles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, concat_ws, sort_array, struct

from tallymill.models.mixture import fit_mixture
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.sampling import DEFAULT_SEED
from tallymill.titles.words import DEFAULT_RULES, WordRules, distinct_title_words


@dataclass(frozen=True)
class Topics:
    """A fitted topic model.

    ``pages`` has ``page_id, topic, confidence``; ``words`` has ``topic, word, weight``.
    """

    pages: DataFrame
    words: DataFrame

    def leading_words(self, n: int) -> DataFrame:
        """Return ``topic, word, weight, place`` for the ``n`` highest-weighted words in each topic."""
        return top_k_per_group(self.words, "topic", n, "weight", "word")

    def label(self, titles: DataFrame, n: int = 5) -> DataFrame:
        """Return ``page_id, topic, confidence, topic_words`` for every title.

        The topic columns are null for titles with no words left after filtering.
        """
        ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
        topic_labels = (
            self.leading_words(n)
            .groupBy("topic")
            .agg(concat_ws(" ", ranked_words).alias("topic_words"))
        )
        page_labels = join_lookup(
            self.pages, topic_labels, "topic", "left", keys_from=self.pages
        )
        return titles.select("page_id").join(page_labels, "page_id", "left")


def fit_topics(
    titles: DataFrame,
    rules: WordRules = DEFAULT_RULES,
    k: int = 20,
    seed: int = DEFAULT_SEED,
) -> Topics:
    """Fit ``k`` topics to all words of all titles.

    A title that shares no words with any other is assigned the largest topic, with confidence ``1 / k``.
    """
    mixture = fit_mixture(
        distinct_title_words(titles.select("page_id", "line"), rules).toDF(
            "id", "item"
        ),
        k,
        seed,
    )
    return Topics(
        mixture.sets.selectExpr(
            "id AS page_id", "best AS topic", "best_share AS confidence"
        ),
        # Scale each word's count by the topic's share of its total, to downweight words common in other topics.
        mixture.items.selectExpr(
            "group AS topic", "item AS word", "uses * uses / total AS weight"
        ),
    )
