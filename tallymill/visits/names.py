"""Fuzzy matching of visitor names that reports merge or split because of spacing and typos."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    md5,
    sort_array,
    split,
    struct,
    to_json,
    unhex,
    xxhash64,
    zip_with,
)

from tallymill.functions.visit_fields import VISITOR_FIELDS, field, field_at, visitor
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup, join_tiled
from tallymill.operators.screening import BloomFilter
from tallymill.session import tasks_for
from tallymill.sources.scratch import materialize, row_count
from tallymill.visits.records import select_visits

MAX_WILDCARD_POSITIONS = 64
_USUAL_FORMS = 12


def visitor_spellings(lines: DataFrame) -> DataFrame:
    """Return ``visitor, spellings, usual_spelling, visits`` for names entered with inconsistent spacing."""
    raw_name = concat_ws(
        ",", *(field_at(part, keep_spaces=True) for part in VISITOR_FIELDS)
    )
    visits = select_visits(lines, visitor(), raw_name.alias("spelling"))
    return (
        count_by(visits, "visitor", "spelling")
        .groupBy("visitor")
        .agg(
            count("*").alias("spellings"),
            F.max(struct("cnt", "spelling"))["spelling"].alias("usual_spelling"),
            F.sum("cnt").alias("visits"),
        )
        .filter("spellings > 1")
    )


def _wildcard_variants(names: DataFrame, text: str, same: Sequence[str]) -> DataFrame:
    """Return ``id, key, check, blanked`` for each name variant with one character or insertion point masked.

    ``key`` and ``check`` form a 128-bit hash of the unmasked part. Two names share a variant if and
    only if one character was substituted, inserted or deleted, so the number of names per variant is
    bounded by the alphabet size. Very long names have whole substrings masked instead, which keeps
    the cost linear in their length without missing any pair.
    """
    suffix_length = "greatest(size - start - width, 0)"
    variant_cols = (
        *same,
        "size",
        "start",
        expr(f"left({text}, start)"),
        expr(f"right({text}, {suffix_length})"),
    )
    return (
        names.withColumn("size", explode(array(length(text), length(text) + 1)))
        .withColumn("width", ceil(col("size") / MAX_WILDCARD_POSITIONS).cast("int"))
        .withColumn("start", expr("explode(sequence(0, size - 1, width))"))
        .select(
            "id",
            xxhash64(lit(1), *variant_cols).alias("key"),
            xxhash64(lit(2), *variant_cols).alias("check"),
            expr(
                f"substring({text}, start + 1, length({text}) - start - {suffix_length}) AS blanked"
            ),
        )
    )


def _apply_bloom_filter(df: DataFrame, keys: DataFrame, hash_col: str) -> DataFrame:
    """Keep rows whose ``hash_col`` is in ``keys``, without a shuffle. False positives are possible."""
    return (
        BloomFilter(keys, hash_col).flag(df, "passes").filter("passes").drop("passes")
    )


def one_slip_apart(names: DataFrame, text: str, same: Sequence[str]) -> DataFrame:
    """Return row pairs, as structs ``a, b``, that match on ``same`` and have edit distance 1 in ``text``.

    ``names`` must be distinct on those columns, and ``text`` must not be empty.
    """
    row_id = unhex(md5(to_json(struct(text, *same))))
    blocking_key = xxhash64(lit(0), *same).alias("kin")
    rows = names.select(
        row_id.alias("id"), struct(*names.columns).alias("row"), blocking_key
    )
    rows = materialize(
        _apply_bloom_filter(rows, count_by(rows, "kin").filter("cnt > 1"), "kin").drop(
            "kin"
        )
    )
    variants = _wildcard_variants(rows.select("id", "row.*"), text, same)
    # Shuffle only the hashes first. Full rows are shuffled just for the few variants that may match.
    num_partitions = tasks_for(names.sparkSession, _USUAL_FORMS * row_count(rows))
    shared_keys = count_by(
        variants.select("key").repartition(num_partitions, "key"), "key"
    ).filter("cnt > 1")
    variants = materialize(_apply_bloom_filter(variants, shared_keys, "key"))
    left = variants.withColumnsRenamed({"id": "id_a", "blanked": "blanked_a"})
    right = variants.withColumnsRenamed({"id": "id_b", "blanked": "blanked_b"})
    pairs = materialize(
        join_tiled(left, right, ["key", "check"])
        .filter("id_a < id_b AND levenshtein(blanked_a, blanked_b, 1) = 1")
        .select("id_a", "id_b")
        .distinct()
    )
    matched_keys = pairs.selectExpr(
        "explode(array(xxhash64(id_a), xxhash64(id_b))) AS key"
    )
    rows = materialize(
        _apply_bloom_filter(
            rows.withColumn("key", xxhash64("id")), matched_keys, "key"
        ).drop("key")
    )
    for side in "ab":
        keyed = pairs.withColumnRenamed(f"id_{side}", "id")
        pairs = join_lookup(keyed, rows, "id").drop("id").withColumnRenamed("row", side)
    return pairs


def one_swap_apart(names: DataFrame, text: str, same: Sequence[str]) -> DataFrame:
    """Like :func:`one_slip_apart`, but match a transposition of two adjacent characters."""
    anagram_key = xxhash64(sort_array(split(text, "")), *same).alias("letters")
    keyed = names.select(anagram_key, struct(*names.columns).alias("row"))
    anagrams = materialize(
        _apply_bloom_filter(
            keyed, count_by(keyed, "letters").filter("cnt > 1"), "letters"
        )
    )
    diff_mask = zip_with(
        *(split(f"{side}.{text}", "") for side in "ab"),
        lambda a, b: (a != b).cast("int"),
    )
    pairs = join_tiled(
        anagrams.toDF("letters", "a"), anagrams.toDF("letters", "b"), "letters"
    )
    is_transposition = array_join(diff_mask, "").rlike(r"\A0*110*\z")
    return pairs.filter(
        (col(f"a.{text}") < col(f"b.{text}")) & is_transposition
    ).select("a", "b")


def similar_visitor_names(lines: DataFrame) -> DataFrame:
    """Return ``visitor_a, visitor_b, visits_a, visits_b`` for names differing only by one last-name edit."""
    name_parts = select_visits(lines, *(field(part) for part in VISITOR_FIELDS))
    names = count_by(
        name_parts.filter("last_name != ''"), *name_parts.columns, name="visits"
    )
    left, right = (
        expr(
            f"struct(concat_ws(' ', {side}.last_name, {side}.first_name, {side}.initial) AS name, {side}.visits)"
        )
        for side in "ab"
    )
    return (
        one_slip_apart(names, "last_name", ["first_name", "initial"])
        .select(least(left, right).alias("a"), greatest(left, right).alias("b"))
        .selectExpr(
            "a.name AS visitor_a",
            "b.name AS visitor_b",
            "a.visits AS visits_a",
            "b.visits AS visits_b",
        )
    )
