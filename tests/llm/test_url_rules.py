"""Tests for URL allow/block rules. All URLs and rules are synthetic."""

import hashlib
from itertools import count

import pytest

from salesmart.llm.jobs import url_verdicts
from salesmart.llm.url_rules import apply_url_rules
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_job_matches_sql, with_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


@pytest.mark.usefixtures("without_broadcasts")
def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("test", "/", "allow"),
        ("Shop.test", "/en/1", "block"),
        ("shop.test", "/en/12", "allow"),
        ("bad.test", None, "block"),
        ("a.tie.test", "/", "allow"),
        ("tie.test", "/ab", "block"),
        ("both.test", "/", "allow"),
        ("both.test", "/", "block"),
        ("sho", "p.test/", "block"),
        (None, "/", "block"),
        ("shop.test", "/", "maybe"),
    ]
    cases = {
        "https://WWW.Shop.Test/en/19?x=/#y": (
            "www.shop.test",
            "/en/19",
            "shop.test/en/1",
            "block",
        ),
        "http://shop.test/en/123": ("shop.test", "/en/123", "shop.test/en/12", "allow"),
        "http://shop.test/EN/1": ("shop.test", "/EN/1", "test/", "allow"),
        "http://workshop.test/en/1": ("workshop.test", "/en/1", "test/", "allow"),
        "http://shop.test?to=http://bad.test/": ("shop.test", "", None, "unknown"),
        "ftp://É.bad.test#/": ("É.bad.test", "", "bad.test", "block"),
        "http://a.tie.test/ab": ("a.tie.test", "/ab", "tie.test/ab", "block"),
        "http://both.test/\n": ("both.test", "/\n", "both.test/", "block"),
        f"://{'a.' * 20_000}test/{'p' * 50_000}": (
            f"{'a.' * 20_000}test",
            f"/{'p' * 50_000}",
            "test/",
            "allow",
        ),
        "bad.test/": ("", "", None, "unknown"),
        "": ("", "", None, "unknown"),
        None: ("", "", None, "unknown"),
    }
    page_ids = [None, *range(1, len(cases))]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, list(zip(page_ids, cases)) * 2)
    )
    verdicts_df = apply_url_rules(
        pages_df,
        with_conflicting_columns(make_df(spark, RULES, rules)),
        default="unknown",
    )
    assert_same_rows(
        verdicts_df.collect(),
        [(page_id, *expected) for page_id, expected in zip(page_ids, cases.values())],
    )


def test_hash_prefix_collision_does_not_match(spark):
    host_by_hash_prefix = {}
    for host in (f"h{n}.test" for n in count()):
        if (
            colliding_host := host_by_hash_prefix.setdefault(
                hashlib.sha256(f"{host}/".encode()).digest()[:4], host
            )
        ) != host:
            break
    pages_df = make_df(
        spark, PAGES, [(1, f"http://{host}/"), (2, f"http://{colliding_host}/")]
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, RULES, [(host, "/", "block")])
    )
    assert {row.page_id: row.verdict for row in verdicts_df.collect()} == {
        1: "block",
        2: "allow",
    }


def test_empty_tables(spark):
    assert apply_url_rules(
        make_df(spark, PAGES, []), make_df(spark, RULES, [("a", "/", "block")])
    ).isEmpty()
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES, [(1, "x://a/")]), make_df(spark, RULES, [])
    )
    assert_same_rows(verdicts_df.collect(), [(1, "a", "/", None, "allow")])


def test_job_matches_reference_sql(spark, large_shop):
    assert_job_matches_sql(url_verdicts, spark, large_shop)
