"""Inverted index and link popularity for title words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from tallymill.functions.expressions import coalesce_zero
from tallymill.links.adjacency import link_edges
from tallymill.links.popularity import in_degree
from tallymill.operators.ranking import sorted_blocks
from tallymill.titles.words import DEFAULT_RULES, WordRules, distinct_title_words


def word_index(
    titles: DataFrame, rules: WordRules = DEFAULT_RULES, block_size: int = 1_000
) -> DataFrame:
    """Build an inverted index of ``word, block_no, pages``, with ascending page ids in bounded blocks."""
    return sorted_blocks(
        distinct_title_words(titles, rules), "word", "page_id", block_size, "pages"
    )


def with_in_links(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return every title with its in-link count, as ``page_id, in_links, line``."""
    in_link_counts = in_degree(link_edges(adjacency), "in_links").withColumnRenamed(
        "page", "page_id"
    )
    return titles.join(in_link_counts, "page_id", "left").select(
        "page_id", coalesce_zero("in_links"), "line"
    )


def word_link_popularity(
    titles: DataFrame, adjacency: DataFrame, rules: WordRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate link statistics per word over the pages whose title contains it.

    Returns ``word, pages, in_links, unlinked_pages, top_page``. In-link counts are joined before
    the titles are tokenized, so the join is one-to-one.
    """
    return (
        distinct_title_words(with_in_links(titles, adjacency), rules)
        .groupBy("word")
        .agg(
            count("*").alias("pages"),
            F.sum("in_links").alias("in_links"),
            count_if(col("in_links") == 0).alias("unlinked_pages"),
            F.max(struct("in_links", "page_id"))["page_id"].alias("top_page"),
        )
    )
