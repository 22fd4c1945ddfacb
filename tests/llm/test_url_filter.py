"""Test URL filter verdicts against a brute-force scan of all rules. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import xxhash64

from feedforge.llm.bloom import build_bloom_filter, might_contain
from feedforge.llm.queries import URL_RULES, load_reference_query, url_verdicts
from feedforge.llm.url_filter import UrlFilter
from feedforge.llm.urls import canonical_url
from tests.archives import create_df
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import ascii_lower, with_clashing_columns

RULES_SCHEMA = "host string, path string, verdict string"
URL_VARIANTS = [
    "https://example.com:443/de/x",
    "http://EXAMPLE.com./de/x#top",
    "http://u:p@example.com/de/x",
    "http://example.com/%64e/x",
    "http://example.com/a/../de/.//x?utm_source=y",
]


def apply_url_filter(spark, pages, rules, **options):
    pages_df = with_clashing_columns(
        create_df(spark, pages, "page_id bigint, url string")
    )
    return (
        UrlFilter(
            with_clashing_columns(create_df(spark, rules, RULES_SCHEMA)), **options
        )
        .judge(pages_df)
        .drop("canonical_url")
    )


def test_longest_rule_wins_and_malformed_urls_are_allowed(spark):
    long_host = "a." * 50_000 + "net"
    cases = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.org/fr/\n://net/": ("É.org", "/fr/\n://net/", "org/fr/", "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
        **dict.fromkeys(["example.net/x", "", None], ("", "", None, "allow")),
    }
    pages = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    assert_rows_equal(
        apply_url_filter(spark, pages, URL_RULES),
        [(page_id, *cases[url]) for page_id, url in pages],
    )


def test_breaks_ties_and_handles_malformed_rules(spark):
    rules = [
        ("a.org", "/b/", "allow"),
        ("org", "/b/c/", "block"),
        ("both.org", "/", "allow"),
        ("BOTH.org", "/", "BLOCK"),
        ("both.org", "/", "allow"),
        ("all.org", None, "block"),
        (None, "/", "block"),
        ("org", "/", None),
        ("or", "g/", "block"),
    ]
    urls = [
        "http://a.org/b/c/",
        "http://both.org/",
        "http://all.org",
        "http://other.org/",
    ]
    expected = [
        (0, "a.org/b/", "allow"),
        (1, "both.org/", "block"),
        (2, "all.org", "block"),
        (3, None, "allow"),
    ]
    assert_rows_equal(
        apply_url_filter(spark, enumerate(urls), rules).select(
            "page_id", "rule", "verdict"
        ),
        expected,
    )


@pytest.mark.parametrize("max_filter_bytes", [32, 1 << 20])
def test_verdicts_are_exact_despite_bloom_filter_false_positives(
    spark, max_filter_bytes
):
    rng = random.Random(1)

    def random_host_and_path():
        return ".".join(rng.choices("abcde", k=rng.randint(2, 4))), "/" + "".join(
            rng.choices("xyz/", k=rng.randint(1, 4))
        )

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(400)}
    urls = [
        "HTTP://{}{}?x".format(*random_host_and_path()).replace("a", "A")
        for _ in range(500)
    ]
    expected = []
    for page_id, url in enumerate(urls):
        host, path = map(ascii_lower, re.search("://([^/]*)([^?]*)", url).groups())
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for (h, p), verdict in rules.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (page_id, host, path, *max(matches, default=(None, "allow"))[-2:])
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert_rows_equal(
        apply_url_filter(
            spark, enumerate(urls), rule_rows, max_filter_bytes=max_filter_bytes
        ),
        expected,
    )


def test_canonical_url_normalizes_variants_and_is_idempotent(spark):
    cases = {
        **dict.fromkeys(URL_VARIANTS, "http://example.com/de/x"),
        " ftp://a.org.:8080\n": "http://a.org:8080/",
        "http://a.org/../%2E%2e/b/c/..?z=1&&a=%7e&gclid=2#?x": "http://a.org/b/?a=%7E&z=1",
        "http://a.org/é %c3%a9+/a%2fb/": "http://a.org/%C3%A9%20%C3%A9%2B/a%2Fb/",
        "http://a.org/100%/%E9/A": "http://a.org/100%/%E9/A",
        f"http://a.org/{'b/' * 5000}{'../' * 4999}": "http://a.org/b/",
        **dict.fromkeys(["a.org/b", "http:///b", "", None]),
    }
    canonical_df = create_df(spark, zip(cases), "url string").selectExpr(
        "url", f"{canonical_url('url')} AS once"
    )
    assert_rows_equal(
        canonical_df.selectExpr("*", canonical_url("once")),
        [(url, expected, expected) for url, expected in cases.items()],
    )


def test_blocklist_applies_to_all_url_variants_unless_a_rule_matches(spark):
    blocklist_df = create_df(
        spark, zip([*URL_VARIANTS[:2], "http://a.org/fr/x", None]), "url string"
    )
    urls = [
        *URL_VARIANTS,
        "http://example.com/de/X",
        "http://example.com/de/x?page=2",
        "http://a.org/fr/x",
        None,
    ]
    rows = (
        apply_url_filter(
            spark,
            enumerate(urls),
            [("org", "/fr/", "allow")],
            blocked_urls=blocklist_df,
        )
        .sort("page_id")
        .collect()
    )
    assert [row.verdict for row in rows] == ["block"] * 5 + ["allow"] * 4
    assert [row.rule for row in rows] == [None] * 7 + ["org/fr/", None]
    assert (rows[0].host, rows[3].path) == ("example.com:443", "/%64e/x")


def test_url_verdicts_blocks_variants_not_matched_by_rules(spark, tmp_path):
    urls = [
        *URL_VARIANTS,
        "http://example.net:80/en/x",
        "http://example.net/en/../x",
        None,
    ]
    create_df(spark, enumerate(urls), "page_id bigint, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert_rows_equal(
        verdicts_df.where("verdict = 'block'").select("page_id", "rule"),
        [(n, None) for n in range(5)],
    )
    assert_matches_sql(verdicts_df, tmp_path, load_reference_query("url_verdicts"))


def test_prefilter_limits_join_candidates_for_large_blocklist(spark):
    pages_df = spark.range(210_000).selectExpr(
        "id AS page_id", "concat('http://a.b.c/', repeat('x', id % 90), id) AS url"
    )
    url_filter = UrlFilter(
        create_df(spark, URL_RULES, RULES_SCHEMA), pages_df.where("page_id < 200000")
    )
    candidates_df = url_filter.screen(pages_df.where("page_id >= 199000")).where(
        "size(hits) > 0"
    )
    n_blocklisted, n_false_positives = candidates_df.selectExpr(
        "count_if(page_id < 200000)", "count_if(page_id >= 200000)"
    ).first()
    assert n_blocklisted == 1000 and n_false_positives < 100


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    blocks = build_bloom_filter(spark.range(5000).select(xxhash64("id")))
    hits = might_contain(
        blocks, spark.range(50_000).select(xxhash64("id")).toArrow()[0].to_numpy()
    )
    assert blocks.nbytes <= 10_000 and hits[:5000].all() and hits[5000:].mean() < 0.005


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        apply_url_filter(spark, [(1, "http://a.net/")], []),
        [(1, "a.net", "/", None, "allow")],
    )
    assert apply_url_filter(spark, [], URL_RULES).isEmpty()
