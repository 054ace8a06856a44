"""Allow or block URLs using a sort-merge range join against an arbitrarily large rule table.

Reversing the labels of ``www.example.com`` gives the key ``com.example.www.``. The keys of a host
and all its subdomains form one interval, and any two such intervals are nested or disjoint. URLs
and rules are range-partitioned on the same boundaries and sorted together. A single sweep over each
partition then matches them, using a stack of the rules whose intervals contain the current key.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymill.llm.rows import bounded_sample, temp_column_name
from tallymill.llm.text import ascii_lower, coalesce_empty
from tallymill.session import shuffle_partitions

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 50


def url_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Build a ``verdict, host, path`` DataFrame from pairs such as ``("block", "example.com/ads/")``."""
    parts = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    rows = [(verdict, host, slash + rest) for verdict, host, slash, rest in parts]
    return spark.createDataFrame(rows, "verdict string, host string, path string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each ``url`` against ``rules`` and add ``host, path, rule, verdict`` to ``pages``.

    The host is the lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; the path follows
    it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule (``verdict,
    host, path``) matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule takes precedence, with ties going to ``block`` and then to the longer host. If
    no rule matches, ``rule`` is null and the verdict is ``default``. Rules with a missing host or an
    unknown verdict are ignored, and a null rule path matches all paths. Rows are evaluated
    independently, and duplicates are preserved.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"the default verdict must be one of {VERDICTS}, but is {default!r}"
        )
    host, path = (
        regexp_extract(coalesce_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    keyed_urls = parsed.select(
        _reversed_host_key(col("host")), "path", struct("*").alias("page")
    )
    valid_rules = rules.filter(col("verdict").isin(*VERDICTS) & (col("host") != ""))
    rule_host = ascii_lower(col("host"))
    rule_path = coalesce_empty("path").alias("path")
    keyed_rules = valid_rules.select(
        _reversed_host_key(rule_host),
        rule_path,
        concat(rule_host, rule_path).alias("rule"),
        "verdict",
    )
    merged = _partition_by_key_range(
        keyed_urls, keyed_rules.distinct()
    ).sortWithinPartitions("key", isnull("rule"), "path")
    schema = StructType([merged.schema[name] for name in ("page", "rule", "verdict")])
    rule_col = temp_column_name()
    verdict_col = temp_column_name()
    evaluated = (
        merged.mapInArrow(_sweep_match_rules, schema)
        .toDF("page", rule_col, verdict_col)
        .select("page.*", rule_col, verdict_col)
    )
    output_columns = {
        "rule": col(rule_col),
        "verdict": coalesce(verdict_col, lit(default)),
    }
    return evaluated.withColumns(output_columns).drop(rule_col, verdict_col)


def _reversed_host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).alias("key")


def _partition_by_key_range(keyed_urls: DataFrame, keyed_rules: DataFrame) -> DataFrame:
    """Union and range-partition URLs and rules, replicating each rule to every partition it overlaps.

    Boundaries come from a bounded sample and affect only partition balance. A hot host produces
    repeated boundaries, and its URLs are spread across all the partitions between them.
    """
    num_partitions = shuffle_partitions(keyed_urls.sparkSession)
    sample_candidates = keyed_urls.select(
        "key", xxhash64(monotonically_increasing_id()).alias("ticket")
    )
    sample = sorted(
        row.key
        for row in bounded_sample(
            sample_candidates, _SAMPLES_PER_RANGE * num_partitions
        ).collect()
    )
    boundaries = np.array(
        [
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        ],
        object,
    )

    @arrow_udf("struct<first: bigint, last: bigint>")
    def find_partition_span(low: pa.Array, high: pa.Array) -> pa.Array:
        first = boundaries.searchsorted(low.to_numpy(zero_copy_only=False), "left")
        last = boundaries.searchsorted(high.to_numpy(zero_copy_only=False), "right")
        return pa.StructArray.from_arrays([first, last], ["first", "last"])

    # Keys end in ".", so substituting "/" (the next ASCII character) gives the interval's upper bound.
    end_key = when(isnull("rule"), col("key")).otherwise(
        regexp_replace("key", r"\.\z", "/")
    )
    df = keyed_urls.unionByName(keyed_rules, allowMissingColumns=True).withColumn(
        "span", find_partition_span("key", end_key)
    )
    first = col("span.first")
    last = col("span.last")
    url_partition = first + pmod(
        xxhash64("page.url", spark_partition_id()), last - first + 1
    )
    df = df.withColumn(
        "span",
        when(isnull("rule"), array(url_partition)).otherwise(sequence(first, last)),
    )
    return (
        df.withColumn("span", explode("span"))
        .repartitionById(num_partitions, col("span").cast("int"))
        .drop("span")
    )


class _HostRules:
    """Longest-prefix index of one host's rules. Paths form nested intervals and must be added in sorted order."""

    def __init__(self, key: str):
        self.key = key
        self._paths: list[str] = []
        self._enclosing: list[int] = []
        self._rules: list[tuple] = []

    def add(self, path: str, rule: str, verdict: str) -> None:
        ranked_rule = (len(rule), verdict == "block", len(self.key), rule, verdict)
        if self._paths and self._paths[-1] == path:
            self._rules[-1] = max(self._rules[-1], ranked_rule)
            return
        self._enclosing.append(self._innermost(path))
        self._paths.append(path)
        self._rules.append(ranked_rule)

    def best(self, path: str) -> tuple:
        """Return the longest matching rule as a tuple that sorts by precedence, or ``()`` if none matches."""
        index = self._innermost(path)
        return self._rules[index] if index >= 0 else ()

    def _innermost(self, path: str) -> int:
        index = bisect_right(self._paths, path) - 1
        while index >= 0 and not path.startswith(self._paths[index]):
            index = self._enclosing[index]
        return index


def _sweep_match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, path, rule, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "path", "rule", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                *_, rule, verdict = max(
                    (host_rules.best(path) for host_rules in stack), default=()
                ) or (None, None)
                rules.append(rule)
                verdicts.append(verdict)
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key))
            stack[-1].add(path, rule, verdict)
        pages = batch["page"].filter(batch["rule"].is_null())
        columns = [pages, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
        yield pa.record_batch(columns, ["page", "rule", "verdict"])
