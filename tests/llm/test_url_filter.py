"""Tests for URL filtering against brute-force rule matching. All hosts are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cropstar.crosscheck import load_sql
from cropstar.llm import queries
from cropstar.llm.url_filter import ALLOW, BLOCK, apply_url_rules, site_of
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)

PAGES_DDL = "page_id long, url string"
RULES_DDL = "host string, path string, verdict string"
URL_FILTER_CASES = [
    (
        "https://A.Example.NET/en/x?y=/de/#z",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("http://example.net?/en/", "example.net", "", None, ALLOW),
    (
        "http://example.com/de/://org/fr/",
        "example.com",
        "/de/://org/fr/",
        "example.com/de/",
        BLOCK,
    ),
    (
        "://É\n.org/fr/" + "x/" * 100_000,
        "É\n.org",
        "/fr/" + "x/" * 100_000,
        "org/fr/",
        ALLOW,
    ),
    ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


@pytest.mark.parametrize("trie_bytes", [1 << 20, 25])
def test_known_and_edge_case_urls_get_expected_verdicts(spark, trie_bytes):
    pages_df = make_df(
        spark,
        PAGES_DDL,
        [(page_id, url) for page_id, (url, *_) in enumerate(URL_FILTER_CASES)] * 2,
    )
    pages_df = with_conflicting_columns(
        pages_df, "host", "rule", "verdict", "page", "address", "row", "_salt"
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES_DDL, queries.URL_RULES), trie_bytes=trie_bytes
    )
    assert result_df.columns == [*pages_df.columns, "path"]
    actual = collect_sorted_rows(
        result_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert (
        [row[1:] for row in actual[::2]]
        == [row[1:] for row in actual[1::2]]
        == URL_FILTER_CASES
    )


@pytest.mark.parametrize("trie_bytes", [1 << 20, 150])
def test_longest_match_applies_regardless_of_rule_partitioning(spark, trie_bytes):
    rng = random.Random(1)

    def generate_address() -> tuple[str, str]:
        segments = rng.choices(["a", "ab", "b", ""], k=rng.randrange(4))
        host_labels = rng.choices(["a", "b", "ab"], k=rng.randrange(1, 4))
        return ".".join(host_labels), "".join(f"/{segment}" for segment in segments)

    rules = [(*generate_address(), rng.choice([ALLOW, BLOCK])) for _ in range(70)] + [
        ("b", "/a", ALLOW),
        ("b", "/a", BLOCK),
    ]
    addresses = [generate_address() for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(h + p), len(h), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, BLOCK, None))[2:])
        )
    pages_df = make_df(
        spark, PAGES_DDL, enumerate(f"http://{host}{path}" for host, path in addresses)
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES_DDL, rules), default=BLOCK, trie_bytes=trie_bytes
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict", "rule") == expected


def test_large_rule_set_checkpoints_pages_only_once(spark):
    def get_checkpoint_bytes() -> int:
        return sum(
            file.stat().st_size
            for file in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
        )

    rng, body_bytes = random.Random(2), 20_000
    rows = [("http://example.net/de/", rng.randbytes(body_bytes)) for _ in range(50)]
    pages_df = make_df(spark, "url string, body binary", rows)
    rules_df = make_df(spark, RULES_DDL, queries.URL_RULES)
    bytes_before = get_checkpoint_bytes()
    assert collect_sorted_rows(
        apply_url_rules(pages_df, rules_df, trie_bytes=12), "verdict"
    ) == [(BLOCK,)] * len(rows)
    assert get_checkpoint_bytes() - bytes_before < 1.5 * len(rows) * body_bytes
    assert apply_url_rules(pages_df.limit(0), rules_df, trie_bytes=25).isEmpty()


def test_handles_edge_case_rules_bare_hosts_and_empty_tables(spark):
    pages_df = make_df(spark, PAGES_DDL, [(None, "http://me@Spam.test.:8080/news/1")])
    empty_rules_df = make_df(spark, RULES_DDL, [])
    rules_df = make_df(
        spark,
        RULES_DDL,
        [("SPAM.test", None, BLOCK), (None, "/", ALLOW), ("", "", ALLOW)],
    )
    assert collect_sorted_rows(
        apply_url_rules(pages_df, rules_df, bare_host=True), "rule", "verdict"
    ) == [("spam.test", BLOCK)]
    assert collect_sorted_rows(pages_df.select(*site_of(col("url")))) == [
        ("spam.test", "news")
    ]
    assert collect_sorted_rows(
        apply_url_rules(pages_df, empty_rules_df), "rule", "verdict"
    ) == [(None, ALLOW)]
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, make_df(spark, RULES_DDL, [("a", "/", None)]))


def test_query_matches_reference_sql_without_shuffle(spark, tables, duck):
    result_df = queries.url_verdicts(spark, tables)
    assert "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df.toArrow(), duck.sql(load_sql("llm/url_verdicts")).to_arrow_table()
    )
