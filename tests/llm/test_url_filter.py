"""Test URL filtering against a brute-force evaluation of every rule on every URL."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from minutebars.llm import jobs, sql
from minutebars.llm.url_filter import apply_url_rules
from minutebars.session import overridden
from tests.compare import assert_matches_sql
from tests.llm.corpora import lowercase_ascii, with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, action string"


def brute_force(page_id, url, rules, default_action="allow"):
    url_parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (lowercase_ascii(url_parts[1]), url_parts[2]) if url_parts else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, action)
        for domain, path_prefix, action in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, default=(None, default_action))[-2:],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force_on_nested_rules(spark, seed):
    rng = random.Random(seed)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "a-b", "é", "😀"], k=rng.randint(1, max_labels)
            )
        )

    def generate_path(max_fragments):
        return "".join(
            rng.choices(["/", "/x", "/x/", "y"], k=rng.randint(0, max_fragments))
        )

    rules = [
        (generate_host(3), generate_path(2), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    pages = [
        (n, f"http://{generate_host(4)}{rng.choice(['', '/'])}{generate_path(3)}")
        for n in range(3000)
    ]
    rules_df = spark.createDataFrame(rules, RULES).withColumns(
        {"key": F.lit(1), "url": F.lit(2)}
    )
    actual = apply_url_rules(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES)), rules_df, "block"
    ).collect()
    assert sorted(actual) == [brute_force(*page, rules, "block") for page in pages]


def test_handles_edge_case_urls_ids_and_rules(spark):
    urls = [
        *[
            None,
            "",
            "example.net/en/",
            "://",
            "x://net/",
            "x://net",
            "x://subnet/",
            "x://.net/",
        ],
        *[
            "HTTP://A.Example.NET/en/1?to=x://org/fr/",
            "x://example.net/EN/",
            "x://a.net?/",
        ],
        "x://É.net/\n",
        *[
            "x://example.net:80/",
            "x://example.net./",
            f"x://{'a.' * 50_000}org/fr/{'b' * 100_000}",
        ],
    ]
    pages = [*enumerate(urls), (None, "x://net/"), (4, "x://net/")]
    ignored_rules = [(None, "/", "block"), ("", "", "block"), ("net", "/en", None)]
    rules_df = spark.createDataFrame(
        [*jobs.URL_RULES * 2, *ignored_rules, ("SubNet", None, "block")], RULES
    )
    actual = apply_url_rules(spark.createDataFrame(pages, PAGES), rules_df).collect()
    normalized_rules = [*jobs.URL_RULES, ("subnet", "", "block")]
    assert Counter(map(tuple, actual)) == Counter(
        brute_force(*page, normalized_rules) for page in pages
    )


def test_handles_empty_inputs(spark):
    pages_df = spark.createDataFrame([(1, "x://net/")], PAGES)
    rules_df = spark.createDataFrame(jobs.URL_RULES, RULES)
    assert apply_url_rules(pages_df, rules_df.limit(0)).collect() == [
        (1, "net", "/", None, "allow")
    ]
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []


def test_unknown_action_raises(spark):
    pages_df = spark.createDataFrame([(1, "x://net/")], PAGES)
    with pytest.raises(PySparkException, match="unknown action"):
        apply_url_rules(
            pages_df, spark.createDataFrame([("net", "/", "deny")], RULES)
        ).collect()


def test_hot_host_does_not_cause_partition_skew(spark):
    pages_df = spark.range(20_000).select(
        F.col("id").alias("page_id"), F.lit("x://hot.net/").alias("url")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        verdicts_df = apply_url_rules(
            pages_df, spark.createDataFrame(jobs.URL_RULES, RULES)
        )
        partition_counts = (
            verdicts_df.groupBy(F.spark_partition_id(), "verdict").count().collect()
        )
    assert {row.verdict for row in partition_counts} == {"block"}
    assert max(row["count"] for row in partition_counts) < 6000


def test_job_matches_reference_sql(spark, large_market_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, large_market_dir), sql.URL_VERDICTS, large_market_dir
    )
