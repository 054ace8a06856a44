"""Entity resolution for names in the visitor log.

Names are normalised for case, accents and whitespace. A name with a typo or a missing initial is
then merged into a more frequent variant. A common name is split into separate people when its visits
fall into unrelated desk clusters, and a placeholder name is treated as a new person per appointment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    sha2,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.names import normalize_name
from tallymill.functions.visit_fields import (
    VISITOR_FIELDS,
    Field,
    field,
    visitee,
    visitor,
)
from tallymill.graph.components import label_connected_components, join_endpoint_labels
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup
from tallymill.operators.overlap import Overlaps, common_groups
from tallymill.operators.screening import BloomFilter
from tallymill.sources.scratch import materialize, materialize_with_cleanup
from tallymill.visits.names import one_slip_apart, one_swap_apart
from tallymill.visits.records import parse_visits, select_visits, typed_visits

# Values that desks enter in place of a real name.
PLACEHOLDER_NAMES = ("", "ANONYMOUS", "GUEST", "UNKNOWN", "UNNAMED", "VISITOR")

_COMMON_SURNAME_MIN_FIRST_NAMES = 3
_MIN_FUZZY_NAME_LENGTH = 4
_RELATED_DESK_MIN_LIFT = 1.25
_RELATED_DESK_MIN_NAMES = 3
_MIN_HOSTS_PER_CLUSTER = 3


def resolve_persons(lines: DataFrame) -> DataFrame:
    """Resolve each valid record to a person, returning ``line_no, visitor, person_id, person, basis``.

    ``person_id`` is the person's smallest line number and ``person`` is their canonical normalised
    name. ``basis`` is the match type: ``name``, ``variant``, ``namesake`` or ``placeholder``.
    """
    records = materialize(_name_records(lines))
    named_records = records.filter(isnull("stand_in"))
    canonical_names = materialize_with_cleanup(_canonical_names, named_records)
    projected = records.select("line_no", "visitor", "desk", "host", "name", "stand_in")
    enriched = join_lookup(
        projected, canonical_names, "name", "left", keys_from=records
    ).withColumns(
        {"is_variant": col("name") != col("usual"), "usual": coalesce("usual", "name")}
    )
    enriched = materialize(enriched.drop("name"))
    clusters = materialize(_namesake_clusters(enriched.filter(isnull("stand_in"))))
    # Most names map to one person whose ID is already known. Only the remaining records are shuffled again.
    key = xxhash64("usual").alias("key")
    enriched = BloomFilter(clusters.select(key), "key").flag(
        enriched.select("*", key), "shared"
    )
    is_ambiguous = col("shared") | isnotnull("stand_in")
    ambiguous = join_lookup(
        enriched.filter(is_ambiguous).drop("person_id", "host"),
        clusters,
        ["usual", "desk"],
        "left",
    )
    ambiguous = materialize(
        ambiguous.withColumn("who", struct("usual", "circle", "stand_in"))
    )
    person_ids = ambiguous.groupBy("who").agg(F.min("line_no").alias("person_id"))
    match_type = (
        when(col("stand_in").isNotNull(), "placeholder")
        .when(col("circle").isNotNull(), "namesake")
        .when(col("is_variant"), "variant")
        .otherwise("name")
    )
    resolved = enriched.filter(~is_ambiguous).unionByName(
        join_lookup(ambiguous, person_ids, "who"), allowMissingColumns=True
    )
    return resolved.select(
        "line_no",
        "visitor",
        "person_id",
        col("usual").alias("person"),
        match_type.alias("basis"),
    )


def person_stats(lines: DataFrame) -> DataFrame:
    """Return ``person_id, person, spellings, first_visit, last_visit, visits`` for each resolved person."""
    attended_time = when(~col("cancelled"), col("visit_time"))
    return (
        resolve_persons(lines)
        .join(typed_visits(lines, "line_no").drop("visitor"), "line_no")
        .groupBy("person_id", "person")
        .agg(
            count_distinct("visitor").alias("spellings"),
            F.min(attended_time).alias("first_visit"),
            F.max(attended_time).alias("last_visit"),
            count("*").alias("visits"),
        )
    )


def _name_records(lines: DataFrame) -> DataFrame:
    """Extract each record's normalised name, desk and host; ``stand_in`` distinguishes placeholder visits."""
    # The comma in a quoted last name such as "DOE, JR" shifts all later fields, so strip the suffix.
    cleaned_line = regexp_replace("line", r'\A *"([^",]*),[^",]*" *,', "$1,").alias(
        "line"
    )
    records = parse_visits(
        select_visits(lines, "line_no", "desk", visitor(), cleaned_line)
    )
    appointment_key = coalesce(
        nullif(field(Field.APPOINTMENT), lit("")), sha2("line", 256)
    )
    is_placeholder = col("last_name").isin(*PLACEHOLDER_NAMES) & col("first_name").isin(
        *PLACEHOLDER_NAMES
    )
    return records.select(
        "line_no",
        "visitor",
        "desk",
        *(
            normalize_name(field(name_field)).alias(name_field.name.lower())
            for name_field in VISITOR_FIELDS
        ),
        normalize_name(visitee()).alias("host"),
        appointment_key.alias("occasion"),
        field(Field.BADGE),
    ).withColumns(
        {
            "name": rtrim(concat_ws(" ", "last_name", "first_name", "initial")),
            "stand_in": when(is_placeholder, concat_ws(" ", "occasion", "badge")),
        }
    )


def _canonical_names(records: DataFrame) -> DataFrame:
    """Map each name to its most frequent variant, returning ``name, usual, common, person_id``.

    ``usual`` is the canonical name and ``common`` indicates whether its last name is common.
    ``person_id`` is the smallest line number across all variants.
    """
    names = materialize(
        records.groupBy("name", "last_name", "first_name", "initial").agg(
            count_distinct("occasion").alias("occasions"),
            F.min("line_no").alias("first_line"),
        )
    )
    is_common = count_distinct("first_name") >= _COMMON_SURNAME_MIN_FIRST_NAMES
    surnames = names.groupBy("last_name").agg(is_common.alias("common"))
    names = materialize(join_lookup(names, surnames, "last_name"))
    vertices = names.selectExpr("name AS page", "occasions", "common", "first_line")
    components = label_connected_components(
        vertices, _variant_edges(names.drop("first_line"), records)
    )
    clustered_names = materialize(components.withColumnRenamed("page", "name"))
    canonical = clustered_names.groupBy("label").agg(
        F.max(_name_priority("")).alias("best"), F.min("first_line").alias("person_id")
    )
    return join_lookup(clustered_names, canonical, "label").selectExpr(
        "name", "best.name AS usual", "best.common", "person_id"
    )


def _name_priority(prefix: str) -> Column:
    return struct(*(prefix + column for column in ("occasions", "common", "name")))


def _find_typo_pairs(names: DataFrame) -> DataFrame:
    """Return name pairs ``a, b`` whose last or first names differ by one character or one transposition."""
    name_parts = names.select(
        struct(*names.columns).alias("whole"),
        "initial",
        expr(
            "stack(2, 'last', last_name, first_name, 'first', first_name, last_name) AS (part, text, rest)"
        ),
    )
    name_parts = name_parts.filter(length("text") >= _MIN_FUZZY_NAME_LENGTH - 1)
    edits, transpositions = (
        find_pairs(name_parts, "text", ["part", "rest", "initial"])
        for find_pairs in (one_slip_apart, one_swap_apart)
    )
    meets_min_length = (
        greatest(length("a.text"), length("b.text")) >= _MIN_FUZZY_NAME_LENGTH
    )
    return (
        edits.unionByName(transpositions)
        .filter(meets_min_length)
        .selectExpr("a.whole AS a", "b.whole AS b")
    )


def _variant_edges(names: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``src, dst`` edges from each name variant to its most likely match.

    Each name has at most one outgoing edge, which points to a higher-priority name. A rare spelling
    that resembles two established names therefore links to only one and cannot merge the two.
    """
    a_is_variant = _name_priority("a.") < _name_priority("b.")
    variant = when(a_is_variant, col("a")).otherwise(col("b")).alias("weak")
    target = when(a_is_variant, col("b")).otherwise(col("a")).alias("strong")
    typo_pairs = _find_typo_pairs(names).select(variant, target)
    typo_pairs = typo_pairs.filter(
        "weak.occasions = 1 OR 3 * weak.occasions <= strong.occasions"
    )

    join_keys = ["last_name", "first_name"]
    name_struct = struct(*names.columns)
    with_initial = names.filter("initial != ''")
    top_names = with_initial.groupBy(*join_keys).agg(
        F.max(_name_priority(""))["name"].alias("leading")
    )
    without_initial = (
        names.filter("initial = ''")
        .select(*join_keys, name_struct.alias("a"))
        .join(top_names, join_keys)
    )
    missing_initial_pairs = join_lookup(
        with_initial.select(*join_keys, name_struct.alias("b")),
        without_initial,
        join_keys,
        keys_from=with_initial,
    )
    # Different initials mean different people, so only one may link to the name without an initial.
    missing_initial_pairs = missing_initial_pairs.filter(
        a_is_variant | (col("b.name") == col("leading"))
    ).select(variant, target)
    candidates = materialize(typo_pairs.unionByName(missing_initial_pairs))

    pairs = candidates.selectExpr(
        "weak.name AS a",
        "strong.name AS b",
        "weak.occasions AS groups_a",
        "strong.occasions AS groups_b",
    )
    name_desks = materialize(
        records.selectExpr("name AS member", "desk AS group").dropna().distinct()
    )
    shared_desk_counts = count_by(
        common_groups(pairs, name_desks), "a", "b", name="shared_desks"
    )
    pair_keys = {
        "a": least("weak.name", "strong.name"),
        "b": greatest("weak.name", "strong.name"),
    }
    return (
        candidates.withColumns(pair_keys)
        .join(shared_desk_counts, ["a", "b"], "left")
        # A rare last name is sufficient evidence for a match. Require a shared desk if the last name
        # is common or if the first names differ, since those could belong to relatives.
        .filter(
            "(NOT weak.common AND weak.first_name = strong.first_name) OR shared_desks > 0"
        )
        .groupBy(col("weak.name").alias("src"))
        .agg(
            F.max(struct("shared_desks", "strong.occasions", "strong.name"))[
                "name"
            ].alias("dst")
        )
    )


def _related_desks(name_desks: DataFrame) -> DataFrame:
    """Return ``desk, other`` pairs that share substantially more names than expected by chance."""
    pairs = Overlaps(
        name_desks.selectExpr("desk AS member", "usual AS group"), 1
    ).pairs()
    pairs = materialize(pairs.toDF("src", "dst", "shared"))
    endpoints = pairs.selectExpr("explode(array(src, dst)) AS page", "shared")
    desk_totals = endpoints.groupBy("page").agg(
        F.sum("shared").cast("double").alias("label")
    )
    expected_shared = (
        col("src_label") * col("dst_label") / endpoints.select(F.sum("shared")).scalar()
    )
    min_shared = greatest(
        _RELATED_DESK_MIN_LIFT * expected_shared, lit(_RELATED_DESK_MIN_NAMES)
    )
    related_pairs = join_endpoint_labels(pairs, desk_totals).filter(
        col("shared") >= min_shared
    )
    return related_pairs.selectExpr("src AS desk", "dst AS other")


def _namesake_clusters(records: DataFrame) -> DataFrame:
    """Return ``usual, desk, circle`` for desks where a common name refers to a different person.

    ``circle`` identifies a cluster: a connected component of related desks. The cluster with the most
    hosts is the primary person, who is also assigned any remaining visits. Another cluster is a separate
    person if it has at least ``_MIN_HOSTS_PER_CLUSTER`` hosts and at least a third as many as the primary.
    """
    name_desks = records.filter(col("desk").isNotNull()).groupBy(
        "usual", "common", "desk"
    )
    name_desks = materialize(name_desks.agg(count_distinct("host").alias("hosts")))
    vertices = name_desks.filter("common").withColumn("page", struct("usual", "desk"))
    candidate_edges = join_lookup(
        vertices, _related_desks(name_desks), "desk"
    ).selectExpr("page AS src", "struct(usual, other AS desk) AS dst")
    edges = candidate_edges.join(vertices.selectExpr("page AS dst"), "dst")
    vertices = materialize(
        vertices.join(
            label_connected_components(vertices.select("page"), edges), "page"
        )
    )
    clusters = vertices.groupBy("usual", "label").agg(F.sum("hosts").alias("hosts"))
    primary_clusters = clusters.groupBy("usual").agg(
        F.max(struct("hosts", "label")).alias("main")
    )
    secondary_clusters = clusters.join(primary_clusters, "usual").filter(
        f"label != main.label AND hosts >= {_MIN_HOSTS_PER_CLUSTER} AND 3 * hosts >= main.hosts"
    )
    return vertices.join(secondary_clusters, "label", "left_semi").selectExpr(
        "usual", "desk", "label.desk AS circle"
    )
