import itertools
import random
from dataclasses import astuple

import pytest

from salelens.llm import queries
from salelens.llm.queries import URL_RULES
from salelens.llm.url_filter import Rule, RuleTrie, classify_urls
from tests.llm.corpora import assert_columns_preserved, rows, with_clashing_columns

RULE_COLUMNS = "verdict string, host string, path string"
# The URLs are synthetic test data.
LONG_HOST = "b." * 100_000 + "net"
LONG_PATH = "/es/" + "c/" * 100_000
CASES = [
    (
        "https://WWW.Example.COM/en/a?q=/x#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    (
        "x://É.example.net/fr/a\nb://c",
        "É.example.net",
        "/fr/a\nb://c",
        "net/fr/",
        "block",
    ),
    ("://net/es/", "net", "/es/", "net/es/", "block"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"a://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/es/", "block"),
]


def brute_force_match_rule(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )


def test_classifies_urls_with_duplicate_rows_and_clashing_columns(spark):
    pages_df = spark.createDataFrame([case[:1] for case in CASES * 2], "url string")
    result = classify_urls(
        with_clashing_columns(pages_df, "host", "verdict"), URL_RULES
    )
    assert rows(result, "url", "host", "path", "rule", "verdict") == dict.fromkeys(
        CASES, 2
    )
    assert_columns_preserved(result)
    assert not rows(classify_urls(pages_df.limit(0), URL_RULES))
    assert set(
        rows(classify_urls(pages_df, [], default="block"), "rule", "verdict")
    ) == {(None, "block")}


def test_trie_matches_brute_force():
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product(["a", "ab"], repeat=n)
    ]
    paths = [""] + [
        "/" + "".join(chars)
        for n in range(5)
        for chars in itertools.product("a/", repeat=n)
    ]
    rng = random.Random(0)
    for _ in range(30):
        rules = [
            Rule(rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
            for _ in range(40)
        ]
        trie = RuleTrie(rules)
        assert all(
            trie.longest_match(*url) == brute_force_match_rule(rules, *url)
            for url in itertools.product(hosts, paths)
        )


def test_rules_dataframe_matches_brute_force(spark):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product(["a", "ab"], repeat=n)
    ]
    paths = [""] + [
        "/" + "".join(chars)
        for n in range(5)
        for chars in itertools.product("é/", repeat=n)
    ]
    rng = random.Random(0)
    rules = [
        Rule(rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(60)
    ]
    rules += [*URL_RULES, *URL_RULES, Rule("allow", "a"), Rule("block", "a")]
    rules_df = spark.createDataFrame(
        [*map(astuple, rules), ("allow", "A", None)], RULE_COLUMNS
    )
    urls = [case[:3] for case in CASES] + [
        (f"x://{host}{path}", host, path) for host in hosts for path in paths
    ]
    pages_df = spark.createDataFrame([url[:1] for url in urls * 2], "url string")

    result = classify_urls(
        with_clashing_columns(pages_df, "host", "verdict", "match"), rules_df
    )
    rule_by_url = {url: brute_force_match_rule(rules, *url[1:]) for url in urls}
    expected = {
        url + ((rule.name, rule.verdict) if rule else (None, "allow")): 2
        for url, rule in rule_by_url.items()
    }
    assert rows(result, "url", "host", "path", "rule", "verdict") == expected
    assert_columns_preserved(result)


def test_empty_and_invalid_rules_dataframes(spark):
    pages_df = spark.createDataFrame([("http://example.org/",)], "url string")
    invalid_rules_df = spark.createDataFrame([("block", None, "/")], RULE_COLUMNS)
    assert rows(
        classify_urls(pages_df, invalid_rules_df.limit(0), default="block"),
        "rule",
        "verdict",
    ) == {(None, "block"): 1}
    with pytest.raises(ValueError, match="a host"):
        classify_urls(pages_df, invalid_rules_df)


def test_block_rule_takes_precedence_on_tie():
    assert (
        RuleTrie([Rule("block", "A.org"), Rule("allow", "a.org")])
        .longest_match("a.org", "")
        .verdict
        == "block"
    )


def test_rejects_invalid_verdict_and_rules_over_broadcast_limit(spark):
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "example.org")
    with pytest.raises(ValueError, match="broadcast"):
        classify_urls(spark.createDataFrame([], "url string"), URL_RULES, max_nodes=3)


def test_query_matches_brute_force(spark, medium_dir):
    result = queries.url_filter(spark, medium_dir).collect()
    assert {row.verdict for row in result} == {"allow", "block"}
    for row in result:
        rule = brute_force_match_rule(URL_RULES, row.host, row.path)
        assert (row.rule, row.verdict) == (
            (rule.name, rule.verdict) if rule else (None, "allow")
        )
