"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from pledgecast.llm import queries
from pledgecast.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tests.llm import corpus
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string"


def reference_url_decision(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (
            len(rule_host + rule_path),
            len(rule_host),
            verdict == BLOCK,
            rule_host + rule_path,
            verdict,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host.lower()}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host.lower(), path, *max(matching_rules, default=(None, ALLOW))[-2:]


def test_query_matches_sql_without_shuffling_the_pages(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert not re.search(r"\bExchange |html", get_physical_plan(verdicts_df))
    corpus.assert_matches_corpus_sql(verdicts_df, queries.URL_VERDICTS_SQL, medium_dir)


def test_random_rules_match_reference_despite_hash_prefix_collisions(
    spark, as_if_large
):
    rng = random.Random(4)

    def random_host(labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    def random_path():
        return rng.choice(["", "/" + "".join(rng.choices("ab/é", k=rng.randint(0, 6)))])

    rules = [
        (
            rng.choice([ALLOW, BLOCK]),
            f"{random_host(['a', 'b', 'ab'])}.a",
            random_path(),
        )
        for _ in range(400)
    ]
    suffixes = rng.choices(["", "?x=/a", "#/b"], k=2000)
    urls = [
        f"http://{random_host(['a', 'A', 'b', 'ab', ''])}{random_path()}{suffix}"
        for suffix in suffixes
    ]
    result_df = classify_urls(
        corpus.table(spark, enumerate(urls), PAGES_SCHEMA),
        create_rule_table(spark, rules),
        prefix_bytes=1,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, *reference_url_decision(url, rules)) for n, url in enumerate(urls)
    )


def test_handles_edge_case_rows(spark):
    deep_host = "x." * 50_000 + "example.net"
    deep_path = "/en" + "/x" * 100_000
    cases = [
        (1, None, "", "", None, BLOCK),
        (2, "", "", "", None, BLOCK),
        (3, "example.net/en/", "", "", None, BLOCK),
        (4, "http://example.net", "example.net", "", None, BLOCK),
        (
            5,
            "HTTP://É.Example.NET/en/?a#b",
            "É.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        (6, "http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        (7, "http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        (
            8,
            "http://example.com?to=http://example.org/fr/",
            "example.com",
            "",
            None,
            BLOCK,
        ),
        (
            9,
            f"://{deep_host}{deep_path}",
            deep_host,
            deep_path,
            "example.net/en/",
            ALLOW,
        ),
        *[(None, "ftp://org/fr/\n", "org", "/fr/\n", "org/fr/", ALLOW)] * 2,
    ]
    pages_df = corpus.with_clashing_columns(
        corpus.table(spark, [case[:2] for case in cases], PAGES_SCHEMA)
    )
    rules = [
        *queries.URL_RULES * 2,
        (ALLOW, None, "/"),
        (ALLOW, "", ""),
        (None, "com", ""),
        ("maybe", "net", None),
    ]
    result_df = classify_urls(pages_df, create_rule_table(spark, rules), default=BLOCK)
    assert collect_sorted_rows(result_df) == sort_rows(
        (page_id, *expected) for page_id, _, *expected in cases
    )


def test_empty_tables(spark):
    pages_df = corpus.table(spark, [(1, "http://example.net/")], PAGES_SCHEMA)
    assert collect_sorted_rows(
        classify_urls(pages_df, create_rule_table(spark, []))
    ) == [(1, "example.net", "/", None, ALLOW)]
    assert (
        classify_urls(
            pages_df.limit(0), create_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )


def test_rejects_malformed_rule(spark):
    with pytest.raises(Exception, match="needs a host without"):
        classify_urls(
            corpus.table(spark, [], PAGES_SCHEMA),
            create_rule_table(spark, [(BLOCK, "example.net", "en")]),
        )
