import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.llm import queries, queries_sql
from tallymill.llm.url_filter import VERDICTS, apply_url_rules, url_rules
from tests.llm.support import assert_equals_sql, lower, with_conflicting_columns
from tests.support import assert_rows, rows, make_df

EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "h://A.B",
    "h://a.b?x/y",
    "h://a.b#/x",
    "h://a.b:80/x",
    "h://É.b/X\n",
    "h://.b/",
]


def make_pages_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def expected_row(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(rule_host + prefix),
            verdict == "block",
            len(rule_host),
            rule_host + prefix,
            verdict,
        )
        for verdict, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_url_verdicts_match_reference_sql(spark, medium):
    assert_equals_sql(
        queries.url_verdicts(spark, medium), medium, "pages", queries_sql.URL_VERDICTS
    )


@pytest.mark.parametrize("ranges", [1, 23])
def test_nested_rules_match_brute_force(spark, configure, ranges):
    configure("spark.sql.shuffle.partitions", str(ranges))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = random.Random(ranges)

    def random_host():
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é", "😀"], k=rng.randint(1, 3))
        )

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (
            rng.choice(VERDICTS),
            random_host(),
            rng.choice([random_path(), random_path(), ""]),
        )
        for _ in range(300)
    ]
    urls = (
        [f"http://{random_host()}{random_path()}?q" for _ in range(2000)]
        + EDGE_CASE_URLS * 2
        + ["h://a.b/" + "x" * 200_000]
    )
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls),
        make_df(spark, rules, "verdict string, host string, path string"),
    )
    assert_rows(verdicts_df, [expected_row(url, rules) for url in urls])


def test_hot_host_is_distributed_across_partitions(spark):
    urls = [f"http://{'busy' if i % 2 else i}.com/{i}" for i in range(4000)]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls), url_rules(spark, [("block", "com/")])
    )
    partition_counts = Counter(
        rows(verdicts_df.select(spark_partition_id(), "verdict"))
    )
    assert {verdict for _, verdict in partition_counts} == {"block"} and max(
        partition_counts.values()
    ) < 1000


def test_invalid_rules_are_ignored(spark):
    rules = [
        (None, "a.b", "/x"),
        ("maybe", "a.b", "/x"),
        ("allow", None, "/"),
        ("allow", "", ""),
        ("allow", "B", None),
    ]
    rules = make_df(spark, rules, "verdict string, host string, path string")
    verdicts_df = apply_url_rules(
        make_pages_df(spark, ["h://a.b/x", None]), rules, default="block"
    )
    assert rows(verdicts_df.select("rule", "verdict")) == [
        (None, "block"),
        ("b", "allow"),
    ]


def test_extra_columns_pass_through_unless_overwritten_by_output(spark):
    pages = with_conflicting_columns(
        make_pages_df(spark, ["h://a.b/x"]), "host rule key page span"
    )
    row = apply_url_rules(pages, url_rules(spark, [("block", "b/")])).first()
    assert (row.host, row.rule, row.key, row.page, row["a.`b"]) == (
        "a.b",
        "b/",
        "key",
        "page",
        "a.`b",
    )


def test_empty_pages_or_rules(spark):
    assert (
        rows(
            apply_url_rules(
                make_pages_df(spark, []), url_rules(spark, queries.URL_RULES)
            )
        )
        == []
    )
    assert rows(apply_url_rules(make_pages_df(spark, ["x"]), url_rules(spark, []))) == [
        ("x", "", "", None, "allow")
    ]
