"""Tests for URL canonicalization and filtering. All URLs, pages and keys are synthetic."""

import posixpath
import random
import re
from itertools import product
from urllib.parse import quote, unquote, urljoin, urlsplit

import pytest
from pyspark.sql import functions as F

from hamsift.llm import queries
from hamsift.llm.blocklist import build_blocklist
from hamsift.llm.bloom import with_bloom_hits
from hamsift.llm.tables import SCHEMAS
from hamsift.llm.url_filter import UrlRule, canonical_url, classify_urls
from hamsift.runtime import create_local_df
from hamsift.sources.tables import table_path
from tests.helpers import assert_same_rows, evaluate, get_physical_plan
from tests.llm.corpora import run_duckdb_query, with_clashing_columns

RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]


def pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 100_000
    cases = {
        "http://M.Example.COM/en/1?a": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "://a.www.example.com/en/#": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://listed.com/": ("listed.com", "/", "com/", "allow"),
        "https://www.Bad.test/a/#top": ("www.bad.test", "/a/", None, "block"),
        "https://bad.test/A": ("bad.test", "/A", None, "allow"),
        f"http://É.test{long_path}": ("É.test", long_path, None, "allow"),
        "a://b\n/c://d": ("b\n", "/c://d", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = pages(
        spark, [*["http://bad.test/a"] * 2, "http://listed.com", "", None]
    )

    classified = classify_urls(pages(spark, cases), blocklist, RULES).drop("page_id")

    assert_same_rows(classified, [(url, *expected) for url, expected in cases.items()])


def test_equivalent_urls_have_same_canonical_form(spark):
    variants = [
        "http://a.test/p?x=1&y=2",
        "https://u@WWW.A.test.:443/p/?y=2&utm_source=z&x=1&#f",
    ]
    others = [
        "http://a.test/p?x=1",
        "http://m.a.test/p?x=1&y=2",
        "http://a.test:8080/p?x=1&y=2",
    ]
    canonical = evaluate(spark, canonical_url, variants + others)
    assert canonical[:2] == ["a.test/p?x=1&y=2"] * 2
    assert len(set(canonical)) == 4


def test_dot_segment_resolution_matches_posix_normpath(spark):
    segments = product(["", ".", "..", "...", "a", ".b"], repeat=4)
    paths = ["/top/" + "/".join(parts) for parts in segments] + ["/a/../b" * 5000]
    canonical = evaluate(
        spark, canonical_url, [f"http://a.test{path}" for path in paths]
    )
    assert canonical == [
        f"a.test{posixpath.normpath(path).rstrip('/')}?" for path in paths
    ]


def test_percent_decodes_only_unreserved_characters(spark):
    escapes = {f"%{byte:02X}": quote(bytes([byte]), safe="") for byte in range(256)}
    escapes |= {
        "%7e": "~",
        "%": "%",
        "%zz": "%zz",
        "%2561": "%2561",
        "é+😀%61": "é+😀a",
    }
    canonical = evaluate(
        spark, canonical_url, [f"http://a.test/x{raw}?y{raw}" for raw in escapes]
    )
    assert canonical == [
        f"a.test/x{expected}?y{expected}" for expected in escapes.values()
    ]


def test_obfuscated_url_does_not_bypass_blocklist(spark):
    urls = ["http://%42ad.test//x/%2e%2E/./%61/b", "http://bad.test/a%2Fb"]
    classified = classify_urls(
        pages(spark, urls), pages(spark, ["http://bad.test/a/b"])
    )
    assert_same_rows(
        classified.select("page_id", "verdict"), [(0, "block"), (1, "allow")]
    )


@pytest.mark.parametrize("max_blocks", [1, 1000], ids=["overfilled", "roomy"])
def test_bloom_false_positives_do_not_block_pages(spark, many_tasks, max_blocks):
    urls = [f"http://a.test/{i}" for i in range(2000)] + ["http://a.test/0"] * 1000
    blocked = set(urls[::2])
    classified = classify_urls(
        pages(spark, urls), pages(spark, blocked), max_blocks=max_blocks
    )

    expected = [
        (i, "block" if url in blocked else "allow") for i, url in enumerate(urls)
    ]
    assert_same_rows(classified.select("page_id", "verdict"), expected)
    assert "ShuffledHashJoin" in get_physical_plan(classified)
    assert not re.search("Python|Arrow|NestedLoop", get_physical_plan(classified))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).select("id", F.col("id").cast("string").alias("key"))
    hits = with_bloom_hits(
        keys, keys.filter("id < 5000").select("key"), "key", 1000
    ).filter("is_hit")
    assert hits.filter("id < 5000").count() == 5000
    assert hits.count() < 5000 + 150


def test_preserves_input_columns_and_duplicate_rows(spark):
    page = with_clashing_columns(pages(spark, ["http://a.test"])).withColumn(
        "page_id", F.lit(None)
    )
    classified = classify_urls(page.union(page), page)
    assert sorted(classified.columns) == sorted([*page.columns, "path", "rule"])
    assert_same_rows(
        classified.select("canonical", "block", "verdict"),
        [("own", "own", "block")] * 2,
    )


def test_handles_empty_inputs(spark):
    non_empty = pages(spark, ["http://a.test"])
    empty = pages(spark, [])
    assert classify_urls(empty, non_empty).collect() == []
    assert classify_urls(non_empty, empty).first().verdict == "allow"
    assert build_blocklist(empty.withColumn("html", F.lit(""))).collect() == []


def reference_page_key(url):
    parts = urlsplit(url)
    params = [
        param
        for param in parts.query.split("&")
        if param and not param.startswith("utm_")
    ]
    path = posixpath.normpath(unquote(parts.path) or "/")
    return parts.hostname.removeprefix("www."), path, *sorted(params)


def test_url_verdicts_match_reference_filter_on_crawl_with_url_variants(spark, folder):
    rng = random.Random(1)

    def generate_url():
        hosts = ["a.test", "B.test", "shop.net", "example.com", "free-bets.test"]
        choices = (
            ["http://", "https://", "https://www."],
            hosts,
            ["/en/", "/fr/", "/x/../fr/", "/"],
            [*"abcdefghijklmnop", "%61"],
            ["", "/", "#top", "?utm_source=x", "?p=1&q", "?q&p=1"],
        )
        return "".join(map(rng.choice, choices))

    def generate_page():
        links = [
            "mailto:a@b.test",
            "../c",
            "d",
            "?p=1&q",
            "//a.test/unseen",
            "/e",
            generate_url(),
        ]
        body = rng.choice([*blocked_bodies, *["<p>the token is a word</p>"] * 40])
        return generate_url(), rng.sample(links, 3), body

    blocked_bodies = ['<meta name="robots" content="noai">', "AKIA" + "X" * 16]
    crawl = [generate_page() for _ in range(600)]
    rows = [
        (page_id, url, "".join(f'<a id="x" href="{link}">' for link in links) + body)
        for page_id, (url, links, body) in enumerate(crawl)
    ]
    rows += [(-1, None, blocked_bodies[0]), (-2, "http://other.test", None)]
    create_local_df(spark, rows, SCHEMAS["pages"]).write.parquet(
        table_path(folder, "pages")
    )

    blocklist = {
        url for url, _, body in crawl if "bets" in url or body in blocked_bodies
    }
    blocklist |= {
        urljoin(url, link) for url, links, _ in crawl if "bets" in url for link in links
    }
    blocked_keys = {reference_page_key(url) for url in blocklist if "://" in url}
    expected = [(-1, "allow"), (-2, "allow")]
    blocked_variants = []
    for page_id, (url, _, _) in enumerate(crawl):
        host, path = f".{urlsplit(url).hostname}", urlsplit(url).path
        host_rules = [
            rule for rule in queries.URL_RULES if host.endswith(f".{rule.host}")
        ]
        matches = [
            (len(rule.name), rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        _, verdict = max(
            matches,
            default=(
                0,
                "block" if reference_page_key(url) in blocked_keys else "allow",
            ),
        )
        expected.append((page_id, verdict))
        blocked_variants += [url] * (
            verdict == "block" and not matches and url not in blocklist
        )

    assert_same_rows(
        queries.url_verdicts(spark, folder).select("page_id", "verdict"), expected
    )
    assert len(blocked_variants) > 30
    assert blocked_keys - {reference_page_key(url) for url, _, _ in crawl}


def test_url_verdicts_match_reference_sql(spark, large_tables):
    expected = run_duckdb_query(large_tables, queries.URL_VERDICTS_SQL)
    assert_same_rows(queries.url_verdicts(spark, large_tables), expected)
    assert {verdict for *_, rule, verdict in expected if rule is None} == {
        "allow",
        "block",
    }
