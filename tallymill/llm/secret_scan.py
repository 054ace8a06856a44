"""Credential detection and proximity matching using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
specific enough to be reported on their own. Weak patterns, such as a user name or a URL, are common
in ordinary text and are reported only if a complementary match is nearby in the same paragraph.
A URL with embedded credentials contains such a pair: ``://user:`` and the password after it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    first,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tallymill.llm.rows import row_key
from tallymill.llm.text import coalesce_empty
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A rule that finds leftmost, non-overlapping matches of ``pattern``, filtered by the ``accept`` regex."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    accept: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
# Character classes for the user and password in ``scheme://user:password@host``.
_URL_USER = r"""[^\s/?#"'<>@:]"""
_URL_PASSWORD = r"""[^\s/?#"'<>@]"""
# Rejects values that start like a variable, a template placeholder or a masked secret.
_NOT_PLACEHOLDER = r"\A(?![$%]?[{<(]|\$[A-Z_]+\Z|\*\*\*)"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        strong=True,
        accept=rf"\A[A-Za-z_]+{_ASSIGNMENT}{_VALUE}{{6}}",
    ),
    Detector("access", "identifier", r"AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", "secret", r"[0-9a-f]{24,}", strong=True),
    Detector(
        "user",
        "identifier",
        rf"(?i:user(?:_?name|[_ ]?id)?|login|(?:client|key)_?id){_ASSIGNMENT}[\w.@-]{{3,}}",
    ),
    Detector(
        "passphrase",
        "secret",
        rf"""(?i:p(?:wd|ass(?:phrase)?)){_ASSIGNMENT}[^\s"';,]{{4,}}""",
    ),
    Detector(
        "opaque",
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}",
        accept=r"\A(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
    ),
    Detector("endpoint", "endpoint", r"""(?<![a-z])[a-z]{2,16}+://[^\s"'<>]+"""),
    Detector(
        "host", "endpoint", rf"(?i:host(?:_?name)?|server){_ASSIGNMENT}[\w.-]{{3,}}"
    ),
    Detector("session_access", "identifier", r"ASIA[A-Z0-9]{16,}"),
    Detector(
        "bearer", "secret", rf"[Bb](?:earer|asic)\x20+{_VALUE}{{16,}}", accept=r"[0-9=]"
    ),
    Detector("url_user", "identifier", rf"://{_URL_USER}*+:(?={_URL_PASSWORD}++@)"),
    Detector(
        "url_password",
        "secret",
        rf"(?<=:)(?<=://{_URL_USER}{{0,256}}:){_URL_PASSWORD}++(?=@)",
        accept=_NOT_PLACEHOLDER,
    ),
)

_PARAGRAPH_END = Detector("paragraph", "boundary", r"\n[\x20\t\r]*\n")


def scan_secrets(
    docs: DataFrame, reach: int = 200, detectors: tuple[Detector, ...] = DETECTORS
) -> DataFrame:
    """Scan for credentials and return ``doc_id, spans`` for each row. Extra input columns are ignored.

    ``spans`` is an array of ``start, end, kind, role, strong`` structs, sorted by start and then by
    detector order. Offsets are zero-based code points with an exclusive end. Strong matches are always
    reported. A weak secret requires a non-overlapping identifier or endpoint within ``reach`` code
    points, and a weak identifier or endpoint likewise requires a secret. Null or empty text has no
    spans. Null and duplicate ids do not affect the result.
    """
    if reach < 1:
        raise ValueError(f"the reach must be positive, but is {reach}")
    matches = materialize(_locate_matches(docs, (*detectors, _PARAGRAPH_END)))
    findings = matches.filter("strong OR kind IS NULL").unionByName(
        _find_paired_weak_matches(matches, reach)
    )
    span = when(
        isnotnull("kind"), struct("start", "detector", "end", "kind", "role", "strong")
    )
    doc_spans = findings.groupBy("row", "copies").agg(
        array_sort(collect_set(span)).alias("spans")
    )
    return doc_spans.withColumn("copies", explode(sequence(lit(1), "copies"))).select(
        "row.doc_id",
        transform("spans", lambda span: span.dropFields("detector")).alias("spans"),
    )


def _locate_matches(docs: DataFrame, detectors: tuple[Detector, ...]) -> DataFrame:
    """Return each accepted match with its offsets and paragraph, plus one null-``kind`` row per document.

    Offsets are cumulative sums of match and gap lengths, so only lengths are shuffled, not text.
    """
    extracted = array(
        *(regexp_extract_all(coalesce_empty(), lit(d.pattern), 0) for d in detectors)
    )
    matches = docs.select(row_key().alias("row"), "text", extracted.alias("found"))
    lengths = concat(
        *(
            _match_and_gap_lengths(index, detector)
            for index, detector in enumerate(detectors)
        )
    )
    distinct_docs = (
        matches.select("row", lengths.alias("steps"))
        .groupBy("row")
        .agg(count("*").alias("copies"), first("steps").alias("steps"))
    )
    lengths = distinct_docs.select(
        "row", "copies", inline(array_append("steps", lit(None)))
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("row", "detector").orderBy("number")
    )
    spans = lengths.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    detector_cols = {
        name: get(lit([getattr(detector, name) for detector in detectors]), "detector")
        for name in ("kind", "role", "strong")
    }
    is_boundary = col("role") == _PARAGRAPH_END.role
    paragraph_index = count_if(is_boundary).over(
        Window.partitionBy("row").orderBy("start")
    )
    return (
        spans.withColumns(detector_cols)
        .withColumn("scope", paragraph_index)
        .filter(isnull("kind") | (col("accepted") & ~is_boundary))
        .select("row", "copies", "scope", "detector", *detector_cols, "start", "end")
    )


def _match_and_gap_lengths(detector_index: int, detector: Detector) -> Column:
    """Return the length of each of a detector's matches and of the gap since the previous match."""
    matches = col("found")[detector_index]
    gaps = when(
        size(matches) > 0, F.slice(split("text", detector.pattern), 1, size(matches))
    )
    pairs = arrays_zip(coalesce(gaps, matches).alias("gap"), matches.alias("match"))
    return transform(
        pairs,
        lambda pair, match_index: struct(
            lit(detector_index).alias("detector"),
            match_index.alias("number"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            pair["match"].rlike(detector.accept).alias("accepted"),
        ),
    )


def _find_paired_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Find weak matches with a nearby complementary match, using a range join within each paragraph.

    The complementary match must end within ``reach`` before the weak match or start within ``reach``
    after it. Offsets are binned by ``reach``, and each bin is aggregated to its minimum and maximum.
    No search range fits strictly between those, so the join is exact while each match joins to at
    most four rows, regardless of how many matches its paragraph contains.
    """
    join_keys = ["row", "scope", "side", "is_secret", "bin"]
    edges = matches.filter("kind IS NOT NULL").selectExpr(
        "row",
        "scope",
        "role = 'secret' AS is_secret",
        "stack(2, 'before', end, 'after', start) AS (side, edge)",
    )
    bins = (
        edges.withColumn("bin", floor(col("edge") / reach))
        .groupBy(*join_keys)
        .agg(F.min("edge").alias("first_edge"), F.max("edge").alias("last_edge"))
    )
    ranges = matches.filter("NOT strong").selectExpr(
        "*",
        "role != 'secret' AS is_secret",
        f"stack(2, 'before', start - {reach}, start, 'after', end, end + {reach}) AS (side, low, high)",
    )
    ranges = ranges.withColumn(
        "bin", explode(array(*(floor(col(bound) / reach) for bound in ("low", "high"))))
    )
    return (
        ranges.join(bins, join_keys)
        .filter("first_edge <= high AND last_edge >= low")
        .select(*matches.columns)
    )
