"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from piecework.llm.queries import URL_RULES
from piecework.llm.url_filter import (
    HostRule,
    filter_urls,
    mine_rules,
    generate_weak_labels,
)
from piecework.sources import scratch
from tests.llm.support import (
    assert_columns_preserved,
    get_executed_plan,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

LONG_PATH = "/" + "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")


def pages(spark, urls):
    return create_df(spark, "page_id long, url string", list(enumerate(urls)))


def create_labelled_urls_df(spark, rows):
    return create_df(spark, "url string, unwanted boolean", rows)


@pytest.fixture(scope="module")
def mined(spark):
    """Mine rules from URLs where "free" and "prize" predict the unwanted label only in combination."""
    rows = [
        ("http://free.test/prize", True),
        ("http://free.test/", False),
        (None, True),
    ]
    rows += [("http://shop.test/prize", False), ("http://free.test/prize", None)]
    return scratch.materialize(mine_rules(create_labelled_urls_df(spark, rows * 5)))


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence_thresholds(
    spark,
):
    rng, rows = Random(3), []
    for _ in range(400):
        words = sorted(rng.sample("abcdefghij", 4))
        rows.append(
            (words, "a" in words or {"b", "c"} <= set(words) or rng.random() < 0.2)
        )
    total_counts = Counter()
    unwanted_counts = Counter()
    for words, unwanted in rows:
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(words, size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * unwanted)
    strong_rules = [
        itemset
        for itemset, count in unwanted_counts.items()
        if count >= max(5, 0.8 * total_counts[itemset])
    ]
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]

    urls_df = create_labelled_urls_df(
        spark, [("x:///" + "/".join(words), unwanted) for words, unwanted in rows]
    )
    rules = mine_rules(urls_df, min_confidence=0.8, min_urls=5).collect()
    actual = [
        (tuple(token[-1] for token in r.tokens), r.support, r.confidence) for r in rules
    ]
    assert {("a",), ("b", "c")} <= set(minimal_rules)
    assert_same_rows(
        actual,
        [
            (rule, unwanted_counts[rule], unwanted_counts[rule] / total_counts[rule])
            for rule in minimal_rules
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_applies_longest_matching_host_rule_then_falls_back_to_mined_rules(
    spark, mined, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast_rows)
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://a.net?to=http://b.org/fr/": ("a.net", "", None, "allow"),
        "http://É.internet/": ("É.internet", "/", None, "allow"),
        "http://free.org/fr/prize": ("free.org", "/fr/prize", "org/fr/", "allow"),
        "http://free.org/es/Prize-1": ("free.org", "/es/Prize-1", None, "block"),
        "http://prize.org/free": ("prize.org", "/free", None, "allow"),
        f"x://free{LONG_PATH}/prize": ("free", f"{LONG_PATH}/prize", None, "block"),
        "free.net/prize": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = filter_urls(
        with_conflicting_columns(pages(spark, [*cases] * 2)), URL_RULES, mined
    )
    rows = collect_sorted(verdicts_df, "page_id")
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [*cases.values()] * 2
    assert (rows[6].mined_rule, rows[6].confidence) == ("host:free path:prize", 1)
    assert_columns_preserved(rows[0], ["host", "path", "rule"])
    assert not re.search("Python|InArrow|InPandas", get_executed_plan(verdicts_df))


def test_weak_labels_treat_unmatched_urls_as_wanted(spark):
    urls = [
        "http://example.com/de/",
        "http://example.com/en/",
        "http://my-casino.org/fr/",
        None,
    ]
    assert_same_rows(
        generate_weak_labels(pages(spark, urls), URL_RULES),
        zip(urls, [True, False] * 2),
    )


def test_duplicate_long_urls_do_not_cause_combinatorial_explosion(spark):
    assert (
        mine_rules(
            create_labelled_urls_df(spark, [(f"x://{LONG_PATH}", True)] * 30)
        ).count()
        == 64
    )


def test_mining_does_not_truncate_urls_with_many_tokens(spark):
    path = "/".join(map("".join, product("abcdefghijklmn", repeat=4)))
    rows = [(f"x:///{path}/prize", True), ("x:///prize", True), ("x:///prize", True)]
    assert [
        rule.tokens
        for rule in mine_rules(create_labelled_urls_df(spark, rows)).collect()
    ] == [["path:prize"]]


@pytest.mark.parametrize(
    "between", [LONG_PATH, "/{0}a/{0}b/{0}c/{0}d/{0}e/{0}f/{0}g/{0}h"]
)
def test_mines_rule_from_distant_tokens(spark, between):
    cases = [("free", "prize", True), ("free", "news", False), ("shop", "prize", False)]
    rows = [
        (f"x://{host}{between.format(prefix)}/{suffix}", unwanted)
        for host, suffix, unwanted in cases
        for prefix in "xyz"
    ]
    assert [
        r.tokens for r in mine_rules(create_labelled_urls_df(spark, rows)).collect()
    ] == [["host:free", "path:prize"]]


def test_support_is_aggregated_across_short_and_long_urls(spark):
    rng = Random(5)
    rows = []
    total_counts = Counter()
    unwanted_counts = Counter()
    for _ in range(80):
        words = rng.sample("abcdefghijklmnopqrst", rng.choice([4, 7, 13]))
        unwanted = "a" in words or rng.random() < 0.4
        rows.append(("x:///" + "/".join(words), unwanted))
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(words), size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * unwanted)
    strong_rules = [
        itemset
        for itemset, count in unwanted_counts.items()
        if count >= 5 and count / total_counts[itemset] >= 0.9
    ]
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]

    rules = mine_rules(create_labelled_urls_df(spark, rows), min_urls=5).collect()
    actual = [
        (tuple(token[-1] for token in rule.tokens), rule.support) for rule in rules
    ]
    assert {len(rule) for rule in minimal_rules} == {1, 2, 3}
    assert_same_rows(actual, [(rule, unwanted_counts[rule]) for rule in minimal_rules])


def test_handles_empty_input(spark):
    empty_rules_df = mine_rules(create_labelled_urls_df(spark, []))
    assert (
        filter_urls(pages(spark, ["http://a.b/"]), [], empty_rules_df).first().verdict
        == "allow"
    )
    assert filter_urls(pages(spark, []), URL_RULES, empty_rules_df).isEmpty()


def test_host_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        HostRule("deny", "net")
