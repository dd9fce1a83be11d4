from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import col, concat, lit

from starhouse.llm.bloom import BlockedBloomFilter
from starhouse.llm.url_filter import RULES_SCHEMA, canonicalize_url, apply_url_rules
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"


def test_equivalent_urls_have_same_canonical_form(spark):
    expected = {
        "https://WWW.Example.org/A/?utm_source=x#top": "//example.org/A",
        "http://user@example.org.:80/A": "//example.org/A",
        "http://example.org:8080?b=2&ref=x&a=1&&reference=3": "//example.org:8080?a=1&b=2&reference=3",
        "file:///etc": None,
        "example.org/A": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert_same_rows(
        urls_df.select("url", canonicalize_url(col("url"))), list(expected.items())
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(concat(lit("key "), "id").alias("key"), "id")
    hits_df = BlockedBloomFilter(keys_df.filter("id < 5000")).possible_hits(keys_df)
    assert hits_df.filter("id < 5000").count() == 5000
    assert hits_df.filter("id >= 5000").count() < 500


@pytest.mark.parametrize("max_blocks", [1, 1 << 20])
def test_url_rules_match_brute_force_regardless_of_bloom_filter_saturation(
    spark, max_blocks
):
    rules = [
        ("allow", "org", "/"),
        ("block", "example.org", "/es/"),
        ("allow", "example.org", "/es/"),
        ("allow", "a.example.org", "/e"),
        ("block", "B.example.com", None),
        ("allow", "com", "/fr/"),
    ]
    hosts = ["org", ".org", "xorg", "example.org", "a.example.org", "notexample.org"]
    hosts += ["x.b.example.com", "org:80", "É.com"]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/es/1",
        "/fr/1",
        "/en/\n2",
        "/" + "x" * 50_000,
    ]
    blocklist = [("xorg", "/es/1"), ("example.org", "/fr/1")]
    pages, expected = [], []
    for page_id, (host, path, suffix) in enumerate(
        product(hosts, paths, ["", "?utm_id=://org/", "#/es/"])
    ):
        matching_rules = [
            (
                len(domain + (path_prefix or "")),
                verdict,
                domain.lower() + (path_prefix or ""),
            )
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain.lower()}")
            and path.startswith(path_prefix or "")
        ]
        _, verdict, rule = max(
            matching_rules,
            default=(0, "block" if (host, path) in blocklist else "allow", None),
        )
        pages.append((page_id, f"http://{host.replace('org', 'ORG')}{path}{suffix}"))
        expected.append((page_id, host, path, rule, verdict, (host, path) in blocklist))
    pages += [pages[3], (None, None), (None, ""), (-1, "example.org/es/")]
    expected += [
        expected[3],
        *((page_id, "", "", None, "allow", False) for page_id in (None, None, -1)),
    ]

    urls = [f"https://www.{host}{path}/" for host, path in blocklist * 2] + [
        f"http://{n}.net" for n in range(2000)
    ]
    blocklist_df = spark.createDataFrame(
        [(url,) for url in [*urls, None, "nonsense"]], "url string"
    )
    rules = spark.createDataFrame(
        [*rules, (None, "org", "/es/1"), ("block", None, ""), ("block", "", "")],
        RULES_SCHEMA,
    )
    actual_df = apply_url_rules(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        rules,
        blocklist_df,
        max_blocks,
    )
    assert_same_rows(actual_df, expected)


def test_empty_rules_allow_all_urls(spark):
    rules_df = spark.createDataFrame([], RULES_SCHEMA)
    actual_df = apply_url_rules(
        spark.createDataFrame([(1, "http://a.b/c")], PAGE_SCHEMA), rules_df
    )
    assert_same_rows(actual_df, [(1, "a.b", "/c", None, "allow", False)])
    assert apply_url_rules(spark.createDataFrame([], PAGE_SCHEMA), rules_df).isEmpty()
