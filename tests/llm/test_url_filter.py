"""All URLs, rules and credentials in this file are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tagferry.llm import bloom, queries, url_filter
from tagferry.llm.bloom import BlockedBloom, BloomFilterSize, bloom_anti_join
from tagferry.llm.url_filter import UrlFilter
from tagferry.llm.urls import canonical_url
from tagferry.runtime.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_native_plan, get_physical_plan, table

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id bigint, url string"

SINGLE_BLOCK_FILTER = BloomFilterSize(max_bytes=64, min_bits_per_key=0)
NO_FILTER = BloomFilterSize(max_bytes=1)


def match_rule_brute_force(url: str | None, rules: list[tuple]) -> tuple:
    """Scan all rules and return the URL's host and path with the longest match's name and verdict."""
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None,) * 4)[2:]


@pytest.mark.parametrize(
    ("size", "max_broadcast"),
    [(BloomFilterSize(), 1 << 20), (SINGLE_BLOCK_FILTER, 1 << 20), (NO_FILTER, 0)],
)
def test_verdicts_match_brute_force_search(spark, monkeypatch, size, max_broadcast):
    plans = []

    def materialize_spy(df, purpose):
        assert_native_plan(df)
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    for module in (bloom, url_filter):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", max_broadcast)
    monkeypatch.setitem(url_filter.salted_join.__kwdefaults__, "piece_rows", 20)
    rng = random.Random(0)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(rng.choices("xy", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(120)
    ]
    blocklist = {"".join(generate_host_and_path(1)) for _ in range(400)}
    pages = [(n, "".join(generate_host_and_path(1))) for n in range(1000)]
    expected = []
    for page_id, url in pages:
        host, path, rule, verdict = match_rule_brute_force(f"x://{url}", rules)
        verdict = verdict or ("block" if url in blocklist else "allow")
        expected.append((page_id, host, path, rule, verdict, url in blocklist))
    assert len({(row[3] is None, *row[4:]) for row in expected}) == 6

    pages_df = table(
        spark,
        [(n, f"https://{url}?utm_source={n}#top") for n, url in pages],
        PAGES_SCHEMA,
    )
    blocklist_df = table(
        spark, [(f"http://www.{url}/",) for url in blocklist], "url string"
    )
    page_filter = UrlFilter.build(table(spark, rules, RULES_SCHEMA), blocklist_df, size)
    verdicts_df = page_filter.judge(pages_df)
    assert_native_plan(verdicts_df)
    assert (
        collect_sorted_rows(
            verdicts_df, "page_id", "host", "path", "rule", "verdict", "listed"
        )
        == expected
    )
    allowed = [row[:1] for row in expected if row[4] == "allow"]
    assert collect_sorted_rows(page_filter.drop_blocked(pages_df), "page_id") == allowed
    expected_join = (
        "BroadcastHashJoin [key" if max_broadcast else "ShuffledHashJoin [key"
    )
    assert any(expected_join in plan for plan in plans)


@pytest.mark.parametrize("size", [BloomFilterSize(), NO_FILTER])
def test_reloaded_filter_applies_rules_and_blocklist(spark, tmp_path, size):
    rules_df = table(
        spark, [("block", "a.b", "/x/"), ("allow", "c.a.b", "/x/y")], RULES_SCHEMA
    )
    page_filter = UrlFilter.build(
        rules_df, table(spark, [("www.d/page/",)], "url string"), size
    )
    page_filter.save(f"{tmp_path}/filter")
    urls = "x://c.a.b/x/z", "x://c.a.b/x/y", "x://d/page", "x://d/other"
    pages_df = table(spark, [*enumerate(urls)], PAGES_SCHEMA)

    verdicts_df = UrlFilter.open(spark, f"{tmp_path}/filter").judge(pages_df)
    assert_native_plan(verdicts_df)
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == [
        (0, "a.b/x/", "block"),
        (1, "c.a.b/x/y", "allow"),
        (2, None, "block"),
        (3, None, "allow"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    for n_keys in (3000, 300_000):
        bloom_filter = BlockedBloom.build(
            spark.range(n_keys), BloomFilterSize(min_bytes=0)
        )
        probe_df = spark.range(n_keys + 100_000).selectExpr("int(id) AS id")
        candidates_df = bloom_filter.possible(probe_df, col("id"))
        assert candidates_df.filter(f"id < {n_keys}").count() == n_keys
        assert 100 < candidates_df.count() - n_keys < 700
    assert BloomFilterSize().blocks_for(300_000_000) * 64 == BloomFilterSize.max_bytes
    assert BloomFilterSize().blocks_for(10**10) == 0


@pytest.mark.parametrize("size", [BloomFilterSize(), SINGLE_BLOCK_FILTER, NO_FILTER])
def test_bloom_anti_join_is_exact_despite_false_positives(spark, size):
    df = spark.range(999).selectExpr(
        "nullif(id, 0) AS id", "1 AS _hashed", "2 AS block"
    )
    unmatched_df = bloom_anti_join(
        df, col("id"), df.select("id").filter("NOT id % 3 <=> 1"), size
    )
    assert collect_sorted_rows(unmatched_df) == [(n, 1, 2) for n in range(1, 999, 3)]


def test_canonicalizes_url_variants(spark):
    expected = {
        " HTTPS://kim:pw@WWW.Example.ORG.:443/A//b/?utm_source=x#top ": "example.org/A/b",
        "example.org/A/./x/../%62/index.html?": "example.org/A/b",
        "//example.org:8080/../..": "example.org:8080/",
        "http://example.org?b=2&&gclid=1&a=%7e%2f": "example.org/?a=~%2F&b=2",
        "http://m.example/100%/%zz%c3%a9/myindex.html": "m.example/100%/%zz%C3%A9/myindex.html",
        "http://example.org/?to=http://a@b/": "example.org/?to=http://a@b/",
        None: None,
    }
    urls_df = table(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_handles_edge_case_rows(spark):
    rules = [
        ("allow", "A.b", "/"),
        ("block", "b", "/x/"),
        ("allow", "c", "/"),
        ("block", "c", "/"),
    ]
    rules += [(None, "d", None), ("block", None, ""), ("block", "", "")]
    long_host = "a." * 100_000 + "e"
    long_path = "/%41" * 100_000
    blocklist = [(None,), ("",), ("f/page",), ("f/page",), (long_host + long_path,)]
    page_filter = UrlFilter.build(
        table(spark, rules, RULES_SCHEMA), table(spark, blocklist, "url string")
    )

    urls = ["", "f/page", "x://a.B/x/", "x://c/", "x://D?/", "x://É.c#://d"]
    rows = [
        (None, None),
        *enumerate(urls),
        (5, urls[5]),
        (6, f"x://{long_host}{long_path}"),
    ]
    schema = f"{PAGES_SCHEMA}, rule int, _url int, `a.b` int"
    pages_df = table(spark, [(*row, 0, 1, 2) for row in rows], schema)
    verdicts_df = page_filter.judge(pages_df)
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == [
        (None, "", "", None, "allow"),
        (0, "", "", None, "allow"),
        (1, "", "", None, "block"),
        (2, "a.b", "/x/", "a.b/", "allow"),
        (3, "c", "/", "c/", "block"),
        (4, "d", "", "d", "block"),
        *[(5, "É.c", "", None, "allow")] * 2,
        (6, long_host, long_path, None, "block"),
    ]
    assert set(collect_sorted_rows(verdicts_df, "_url", "`a.b`")) == {(1, 2)}
    assert page_filter.drop_blocked(pages_df).columns == pages_df.columns
    assert page_filter.judge(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_report_allows_all_urls_with_empty_rules_and_blocklist(spark, tmp_path):
    table(spark, [(1, "x://a/b")], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    for name, schema in ("url_rules", RULES_SCHEMA), ("listed_urls", "url string"):
        table(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert collect_sorted_rows(verdicts_df) == [(1, "a", "/b", None, "allow", False)]
