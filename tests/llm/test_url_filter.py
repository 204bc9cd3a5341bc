"""Tests for URL rules, canonicalization and the Bloom filter. All URLs and credentials are fake."""

import pytest
from pyspark.sql import functions as F

from curbline.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    records,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, get_physical_plan, collect_rows

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "tie.example"),
    UrlRule(BLOCK, "tie.example"),
]
LONG_PATH = "/" + "x" * 100_000
URL_CASES = [
    (
        "http://A.Example.NET/en/x?q#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
    ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
    ("x\n://É.example/a://b.net/\n", "É.example", "/a://b.net/\n", None, ALLOW),
    ("http://tie.example", "tie.example", "", "tie.example", BLOCK),
    *[("http://listed.example/a", "listed.example", "/a", None, BLOCK)] * 2,
    (f"http://long.example{LONG_PATH}", "long.example", LONG_PATH, None, ALLOW),
    *((url, "", "", None, ALLOW) for url in (None, "", "example.net/", "://")),
]


def create_urls_df(spark, urls):
    return create_df(spark, ({"url": url} for url in urls), "url string")


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    blocklist = [
        *["https://www.listed.example/a/"] * 2,
        "http://a.example.net/en/x?q",
        None,
        "://",
    ]
    pages = with_conflicting_columns(
        create_urls_df(spark, [row[0] for row in URL_CASES])
    ).withColumn("host", F.lit(0))
    classified = records(
        classify_urls(
            pages, with_conflicting_columns(create_urls_df(spark, blocklist)), RULES
        )
    )
    columns = ("url", "host", "path", "rule", "verdict")
    assert_rows([tuple(row[name] for name in columns) for row in classified], URL_CASES)
    assert_conflicting_columns_unchanged(classified)


def test_equivalent_urls_share_canonical_form(spark):
    url_variants = [
        "http://shop.example/A?a=1&b=2",
        "HTTPS://user:pw@WWW.Shop.Example.:443/A//?b=2&utm_source=x&a=1#top",
    ]
    canonical_df = create_urls_df(spark, url_variants).select(
        canonical_url(F.col("url"))
    )
    assert collect_rows(canonical_df) == [("shop.example/A?a=1&b=2",)] * 2


@pytest.mark.parametrize(
    ("max_bytes", "false_alarms"), [(1 << 20, range(100)), (64, [9000])]
)
def test_exact_join_removes_all_false_positives(spark, max_bytes, false_alarms):
    pages = spark.range(10_000).selectExpr(
        "id", "concat('http://pages.example/', id) AS url"
    )
    classified = classify_urls(
        pages, pages.filter("id % 10 = 0"), max_filter_bytes=max_bytes
    )
    assert "ShuffledHashJoin" in get_physical_plan(classified)
    rows = records(classified)
    assert sorted(row["id"] for row in rows if row["verdict"] == BLOCK) == [
        *range(0, 10_000, 10)
    ]
    assert sum(row["suspected"] and not row["listed"] for row in rows) in false_alarms


def test_handles_empty_pages_or_blocklist(spark):
    urls_df = create_urls_df(spark, ["http://a.example/"])
    empty_df = create_urls_df(spark, [])
    assert collect_rows(classify_urls(urls_df, empty_df).select("verdict")) == [
        (ALLOW,)
    ]
    assert classify_urls(empty_df, urls_df).isEmpty()
