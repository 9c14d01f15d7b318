"""URL rules against a plain loop over all rules. URLs and rules are made up for the test."""

import random

import pytest

from eventlens.llm import url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("a.com", "/xx", "block"), ("com", "/xxyy", "allow"), ("net", "", "block"), ("net", "x", "allow"), ("org", "/é", "block"), ("org", "/é", "allow")]
URLS = [
    None, "", "no scheme", "http://", "https://WWW.Example.COM/en/1?q=/fr/", "http://example.com/en", "http://badexample.com/en/2", "http://m.www.example.com/en/#x",
    "ftp://a.com/xxyy", "http://x.net", "http://net?x", "http://com", "http://com/", "http://org/é/1", "http://a.org/e", "http://example.com./en/", "http://com:80/", "x://a.com/b://net/", "http://a.com\n/xx",
]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    ends = [i for i, c in enumerate(rest) if c in "/?#"] + [len(rest)]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[: ends[0]])
    path = rest[ends[0] :].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


@pytest.mark.parametrize("broadcast", [url_rules.BROADCAST_RULES, 0])
def test_the_longest_fitting_rule_decides(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_rules, "BROADCAST_RULES", broadcast)
    rows = [(i, url, "other") for i, url in enumerate(URLS)] + [(1, URLS[4], "other"), (1, URLS[4], "other"), (None, URLS[5], "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, *expected(url))) for i, url, _ in rows)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_the_filter_passes_every_listed_key_and_few_others(spark):
    random.seed(3)
    keys = spark.createDataFrame([(f"{random.getrandbits(60):x}.com/",) for _ in range(5000)], "key string")
    others = spark.range(5000).selectExpr("concat('other', id, '.com/') as key")
    blocks = url_rules._blocks(5000)
    table = url_rules.bloom_filter(keys, blocks)
    passed = [rows.withColumn("block", url_rules._block_of(rows.key, blocks)).join(table, "block").where(url_rules._may_hold(table.bits, rows.key)).count() for rows in (keys, others)]
    assert passed[0] == 5000
    assert passed[1] < 150
