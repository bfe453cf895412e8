"""Tests for URL rule precedence and hash collision handling, using synthetic URLs."""

from hashlib import sha256
from itertools import count

import pytest

from tests.helpers import create_df, collect_sorted_rows
from tickbars.llm.url_filter import RULE_SCHEMA, filter_urls

RULES = [
    ("test", "/", "allow"),
    ("Shop.test", None, "block"),
    ("shop.test", "/open", "allow"),
    ("test", "/abcd", "block"),
    ("a.test", "/ab", "allow"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    (None, "/", "block"),
    ("other.test", "/", None),
]

EXPECTED_VERDICTS = {
    "http://www.SHOP.test": ("shop.test", "block"),
    "http://shop.test/opening?x": ("shop.test/open", "allow"),
    "http://workshop.test/x": ("test/", "allow"),
    "http://a.test/abcd": ("a.test/ab", "allow"),
    "http://both.test/": ("both.test/", "block"),
    "http://other.test/": ("test/", "allow"),
    "http://other.test?/": (None, "review"),
    None: (None, "review"),
}


def get_url_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages = create_df(spark, list(enumerate(urls)), "page_id long, url string")
    result = filter_urls(pages, create_df(spark, rules, RULE_SCHEMA), **options)
    return [
        row[1:]
        for row in collect_sorted_rows(result.select("page_id", "rule", "verdict"))
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_applies_most_specific_rule_with_and_without_broadcast(spark, broadcast_bytes):
    actual = get_url_verdicts(
        spark,
        EXPECTED_VERDICTS,
        RULES,
        default="review",
        broadcast_bytes=broadcast_bytes,
    )
    assert actual == list(EXPECTED_VERDICTS.values())


def test_hash_prefix_collision_does_not_match(spark):
    hosts_by_hash = {}
    for host in (f"host{i}.test" for i in count()):
        if (
            colliding_host := hosts_by_hash.setdefault(
                sha256(f"{host}#/".encode()).digest()[:4], host
            )
        ) != host:
            break
    actual = get_url_verdicts(
        spark, [f"http://{host}/", f"http://{colliding_host}/"], [(host, "/", "block")]
    )
    assert actual == [(f"{host}/", "block"), (None, "allow")]


def test_empty_rules_return_default_verdict(spark):
    assert get_url_verdicts(spark, ["http://a.test/"], []) == [(None, "allow")]
