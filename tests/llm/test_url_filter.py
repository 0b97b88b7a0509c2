"""Tests for URL filter rules and path templates. All sites are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.samples import VOCABULARY, sort_rows, collect_sorted
from wardbook.llm.queries import URL_RULES, url_verdicts
from wardbook.llm.url_filter import TreeSettings, filter_urls


def run_url_filter(spark, pages: list[tuple], *options):
    schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "unwanted": pa.bool_()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, page)) for page in pages], schema
    )
    conflicting_columns = dict.fromkeys(
        ("host", "path", "label", "shape", "template"), lit("other")
    )
    input_df = spark.createDataFrame(table).withColumns(conflicting_columns)
    return filter_urls(input_df, col("unwanted"), *options)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.COM/en/A?x=/de/",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/#top", "m.example.com", "/en/", "example.com/en/"),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None),
        ("http://a.net:80/es/", "a.net:80", "/es/", None),
        ("x://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/"),
        ("http://İ.telecom/", "İ.telecom", "/", None),
        ("example.com/en/", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    verdicts_df = run_url_filter(
        spark, [(None, url, None) for url, *_ in cases], URL_RULES
    )
    block_rules = ("example.com/en/", "net/fr/")
    assert collect_sorted(verdicts_df, "host", "path", "rule", "verdict") == sort_rows(
        (host, path, rule, "block" if rule in block_rules else "allow")
        for _, host, path, rule in cases
    )


def test_generalises_merges_and_blocks_path_templates(spark):
    def label_if_odd(n: int, unwanted: bool) -> bool | None:
        return unwanted if n % 2 else None

    pages = []
    for n, word in enumerate(VOCABULARY[:24]):
        pages += [
            (f"http://blog.test/tag/{word}", label_if_odd(n, True)),
            (f"http://blog.test/post/{n}.html", label_if_odd(n, False)),
            (f"http://blog.test/new/{n}", None),
            (f"http://wiki.test/tag/{word}", label_if_odd(n, False)),
            *(
                (f"http://shop.test/{country}/cart/{n}", label_if_odd(n, True))
                for country in ("uk", "de")
            ),
            *(
                (f"http://shop.test/{country}/item/{n}", label_if_odd(n, False))
                for country in ("uk", "de")
            ),
        ]
    pages += [("http://tiny.test/a/b/c/d/e", True)]
    verdicts_df = run_url_filter(
        spark, [(n, *page) for n, page in enumerate(pages)], (), TreeSettings(depth=3)
    )
    templates_df = verdicts_df.groupBy(
        "host", "template", "verdict", F.round("purity", 2)
    ).count()
    assert collect_sorted(templates_df, "*") == [
        ("blog.test", "/new/{n}", "allow", 0.2, 24),
        ("blog.test", "/post/{n}.html", "allow", 0.03, 24),
        ("blog.test", "/tag/*", "block", 0.89, 24),
        ("shop.test", "/*/cart/{n}", "block", 0.94, 48),
        ("shop.test", "/*/item/{n}", "allow", 0.02, 48),
        ("tiny.test", "/a/b/c/d/e", "allow", 0.47, 1),
        ("wiki.test", "/tag/*", "allow", 0.03, 24),
    ]


@pytest.mark.parametrize("copies", [0, 50])
def test_duplicate_rows_count_as_one_observation(spark, copies):
    verdicts_df = run_url_filter(
        spark, [(1, "http://a.test/" + "x" * 50_000, True)] * copies
    )
    assert collect_sorted(verdicts_df, "verdict") == [("allow",)] * copies


def test_query_returns_verdict_for_every_page(spark, folders):
    pages_df = spark.read.parquet(f"{folders['medium']}/pages.parquet")
    verdicts_df = url_verdicts(spark, folders["medium"])
    assert collect_sorted(verdicts_df, "page_id") == collect_sorted(pages_df, "page_id")
    assert set(collect_sorted(verdicts_df, "verdict")) == {("allow",), ("block",)}
