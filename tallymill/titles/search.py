"""Title search: prefix autocomplete, and similarity search for orphan pages."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lag,
    least,
    left,
    length,
    lit,
    ln,
    nth_value,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from tallymill.functions.words import DEFAULT_DELIMITERS, normalize_title
from tallymill.links.popularity import page_flags
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.voting import best_items
from tallymill.session import tasks_for
from tallymill.sources.scratch import (
    materialize,
    release,
    row_count,
    materialize_with_cleanup,
)
from tallymill.titles.pages import with_in_links
from tallymill.titles.words import DEFAULT_RULES, WordRules, distinct_title_words

_INITIAL_PREFIX_LENGTHS = 8
# Word subsets are enumerated only for titles with at most this many words.
SHORT_TITLE_WORDS = 10
_SQUARED_NORM_SQL = (
    "aggregate(words, 0D, (total, word) -> total + word.weight * word.weight)"
)


def autocomplete(
    titles: DataFrame,
    adjacency: DataFrame,
    delimiters: str = DEFAULT_DELIMITERS,
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` most linked pages for each title prefix, as ``typed, pages, top_pages``.

    Titles are lower-cased and their words joined by spaces. A prefix is included as long as its parent
    (one character shorter) matches more than ``n`` titles; beyond that a client can filter its results.
    Each pass doubles the maximum prefix length, for titles whose prefix still has over ``n`` matches.
    """
    text = normalize_title(col("line"), delimiters).alias("text")
    pages = materialize(
        with_in_links(titles, adjacency)
        .select("page_id", "in_links", text)
        .filter("text != ''")
    )
    results = []
    shortest = 1
    longest = _INITIAL_PREFIX_LENGTHS
    while not results or row_count(pages):
        results.append(
            materialize_with_cleanup(_suggestions, pages, shortest, longest, n)
        )
        frequent_prefixes = (
            results[-1]
            .filter((length("typed") == longest) & (col("pages") > n))
            .select("typed")
        )
        remaining = pages.filter(length("text") > longest).withColumn(
            "typed", substring("text", 1, longest)
        )
        previous = pages
        pages = materialize_with_cleanup(
            join_lookup, remaining, frequent_prefixes, "typed", "left_semi", remaining
        )
        release(previous)
        shortest, longest = longest + 1, 2 * longest
    return reduce(DataFrame.union, results)


def _suggestions(pages: DataFrame, shortest: int, longest: int, n: int) -> DataFrame:
    lengths = explode(sequence(lit(shortest), least(length("text"), lit(longest))))
    prefixes = pages.withColumn("length", lengths).withColumn(
        "typed", left("text", "length")
    )
    counts = materialize(count_by(prefixes, "typed", name="pages"))
    frequent_prefixes = counts.filter(col("pages") > n).selectExpr("typed AS shorter")
    # A prefix has at most one child per character in the alphabet, so there are no hot join keys.
    eligible = counts.join(
        frequent_prefixes, expr("shorter = left(typed, length(typed) - 1)"), "left"
    )
    eligible = eligible.filter(
        f"length(typed) = {shortest} OR shorter IS NOT NULL"
    ).drop("shorter")
    candidates = join_lookup(
        prefixes.select("typed", "page_id", "in_links"),
        eligible,
        "typed",
        keys_from=prefixes,
    )
    ranked_page_ids = sort_array(collect_list(struct("place", "page_id")))["page_id"]
    top_pages = top_k_per_group(candidates, "typed", n, "in_links", "page_id")
    return top_pages.groupBy("typed", "pages").agg(ranked_page_ids.alias("top_pages"))


def orphan_adopters(
    titles: DataFrame,
    adjacency: DataFrame,
    rules: WordRules = DEFAULT_RULES,
    n: int = 5,
) -> DataFrame:
    """Return each orphan's ``n`` most similar non-orphan pages, as ``page, place, adopter, similarity``.

    The score is the cosine similarity between titles, with each distinct word weighted by its inverse
    document frequency (IDF). Ties go to the larger page id. The result is exact. Short titles are joined
    on shared word subsets, which scales linearly with the number of titles; pairs involving a long title
    are scored by summing per-word contributions.
    """
    if n < 1:
        raise ValueError(f"at least one place is needed, not {n}")
    page_words = materialize(
        distinct_title_words(titles.select("page_id", "line"), rules)
    )
    idf = count_by(page_words, "word").select(
        "word", ln(titles.count() / col("cnt")).alias("weight")
    )
    vectors = materialize(
        join_lookup(page_words, idf.filter("weight > 0"), "word")
        .repartition(tasks_for(titles.sparkSession, row_count(page_words)), "page_id")
        .groupBy("page_id")
        .agg(expr("sort_array(collect_list(struct(weight, word))) AS words"))
        .selectExpr("page_id AS page", "words", f"sqrt({_SQUARED_NORM_SQL}) AS norm")
        .join(page_flags(adjacency), "page")
        .select("page", "has_inlink", "norm", "words")
    )
    orphans = vectors.filter("NOT has_inlink")
    candidates = vectors.filter("has_inlink")
    is_short = size("words") <= SHORT_TITLE_WORDS
    matches = _score_by_shared_subsets(
        orphans.filter(is_short), candidates.filter(is_short), n
    )
    for queries, corpus in (
        (orphans.filter(~is_short), candidates),
        (orphans.filter(is_short), candidates.filter(~is_short)),
    ):
        query_weights = _normalize_weights(queries).toDF("user", "list", "weight")
        postings = _normalize_weights(corpus).toDF("item", "list", "vote")
        matches = matches.union(best_items(query_weights, postings, n).drop("place"))
    matches = matches.repartition(
        tasks_for(titles.sparkSession, n * _count_word_subsets(orphans)), "page"
    )
    scored = matches.groupBy("page", "adopter").agg(
        F.max("similarity").alias("similarity")
    )
    scored = scored.withColumn("rounded", expr("rint(similarity * 1e9)"))
    return top_k_per_group(scored, "page", n, "rounded", "adopter").select(
        "page", "place", "adopter", "similarity"
    )


def _normalize_weights(vectors: DataFrame) -> DataFrame:
    return vectors.select("page", "norm", inline("words")).selectExpr(
        "page", "word", "weight / norm"
    )


def _count_word_subsets(vectors: DataFrame) -> int:
    return (
        vectors.selectExpr(
            f"sum(shiftleft(1L, least(size(words), {SHORT_TITLE_WORDS})))"
        ).first()[0]
        or 0
    )


def _word_subsets(vectors: DataFrame) -> DataFrame:
    """Return ``page, norm, key, check, squares`` for each non-empty subset of a title's words.

    ``key`` and ``check`` are two hashes of the subset.
    """
    masks = vectors.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(words)) - 1)) AS mask"
    )
    subsets = masks.selectExpr(
        "page", "norm", "filter(words, (word, at) -> bit_get(mask, at) = 1) AS words"
    )
    hashes = "xxhash64(1, words.word) AS key", "xxhash64(2, words.word) AS check"
    return subsets.selectExpr(
        "page", "norm", *hashes, f"{_SQUARED_NORM_SQL} AS squares"
    )


def _score_by_shared_subsets(
    orphans: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Return ``page, adopter, similarity`` per shared word subset; a pair's maximum is its cosine similarity.

    Among the candidates that contain a subset, those with the smallest norm score highest. So a
    candidate in an orphan's top ``n`` is also in the top ``n`` for the full set of words they share,
    or close enough to tie after rounding.
    """
    spark = orphans.sparkSession
    join_keys = ["key", "check"]
    num_partitions = tasks_for(spark, _count_word_subsets(orphans.union(candidates)))
    window = Window.partitionBy(*join_keys).orderBy("norm", desc("adopter"))
    row_num = row_number().over(window)
    tie_start = when(~col("norm").eqNullSafe(lag("norm").over(window)), row_num)
    ranked_candidates = (
        _word_subsets(candidates)
        .selectExpr(*join_keys, "page AS adopter", "norm")
        .repartition(num_partitions, *join_keys)
        .withColumns(
            {
                "place": row_num,
                "first_equal": tie_start,
                "last_norm": nth_value("norm", n).over(window),
            }
        )
        .withColumn("first_equal", F.max("first_equal").over(window))
        .filter(f"place - first_equal < {n}")
        .selectExpr(
            *join_keys,
            "adopter",
            "norm",
            f"if(place <= {n}, 0, 1 / last_norm - 1 / norm) AS behind",
        )
    )
    queries = (
        _word_subsets(orphans)
        .selectExpr(*join_keys, "page", "squares / norm AS share")
        .repartition(num_partitions, *join_keys)
    )
    min_shares = queries.groupBy(*join_keys).agg(F.min("share").alias("least"))
    top_candidates = ranked_candidates.join(min_shares.hint("merge"), join_keys).filter(
        "behind * least < 2e-9"
    )
    return queries.join(top_candidates.hint("merge"), join_keys).selectExpr(
        "page", "adopter", "share / norm AS similarity"
    )
