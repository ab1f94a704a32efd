"""Tests for URL filtering. All hostnames in this module are fictitious."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from playmart.llm import bloom
from playmart.llm.queries import URL_RULES
from playmart.llm.url_filter import filter_urls
from tests.helpers import sort_rows, rows
from tests.llm.samples import create_documents_df


def run_url_filter(spark, urls, rules):
    pages_df = create_documents_df(spark, urls, "page_id long, url string")
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    return filter_urls(pages_df, rules_df)


def brute_force(url: str | None, rules) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def test_bloom_filter_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(30_000).selectExpr("id", "string(id) AS key")
    cascade = bloom.BloomFilterCascade.of(
        universe_df.filter("id % 30 = 0"), universe_df
    )
    assert len(cascade.levels) > 2
    assert universe_df.filter(cascade.levels[0].passes(F.col("key"))).count() > 1000
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 30 == 0)
    ).isEmpty()


def test_bloom_filter_cascade_raises_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    keys_df = spark.range(100).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="split the list"):
        bloom.BloomFilterCascade.of(keys_df, keys_df)


def test_filter_urls_matches_brute_force_on_many_rules_without_join(spark, capsys):
    rng = Random(3)

    def random_host(n_labels: int) -> str:
        return ".".join(rng.choices(["a", "b", "ab", "c", "d", "e"], k=n_labels))

    def random_path(length: int) -> str:
        return ("/" + "".join(rng.choices("xy/", k=length)))[:length]

    rules = [
        (
            rng.choice(["allow", "block"]),
            random_host(rng.randint(1, 3)),
            random_path(rng.randrange(5)),
        )
        for _ in range(150)
    ]
    urls = [
        (page_id, f"http://{random_host(page_id % 4 + 1)}{random_path(page_id % 7)}")
        for page_id in range(3000)
    ]
    result_df = run_url_filter(
        spark, urls, [*rules, (None, "a", "/"), ("block", None, "/"), ("block", "", "")]
    )
    assert rows(result_df) == [
        (page_id, *brute_force(url, rules)) for page_id, url in urls
    ]
    result_df.explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("rules", [URL_RULES, []], ids=["rules", "none"])
def test_filter_urls_handles_edge_case_urls(spark, rules):
    urls = [
        None,
        "",
        "example.net/de/",
        "://",
        "http://a.net",
        "http://a.net?x=/",
        "http://internet/",
        "HTTP://WWW.Example.NET/en/A#/de/",
        "http://example.net/EN/",
        "http://example.net:80/",
        "http://İ.org/fr/\n?u=http://b.net/",
        "http://notexample.com/de/",
        "http://example.com/de/",
        "http://" + "a." * 50_000 + "net/" + "b/" * 50_000,
    ]
    input_rows = [*enumerate(urls), (12, urls[12]), (None, urls[12])]
    expected = sort_rows(
        (page_id, *brute_force(url, rules)) for page_id, url in input_rows
    )
    assert rows(run_url_filter(spark, input_rows, list(rules))) == expected
