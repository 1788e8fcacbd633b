import random
from fnmatch import fnmatchcase

import pytest

from indexloom.llm.queries import SITE_RULES, url_verdicts
from indexloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    HOST_BLOCKLIST,
    GlobAutomaton,
    UrlRule,
    evaluate_url_rules,
)
from tests.helpers import sort_rows, collect_sorted, table
from tests.llm import plain
from tests.llm.corpora import with_clashing_columns


def make_pages(spark, rows):
    return with_clashing_columns(table(spark, "page_id bigint, url string", rows))


def test_multiword_automaton_matches_sequential_fnmatch():
    rng = random.Random(0)

    def make_random_text(alphabet, min_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, 7)))

    rules = [
        UrlRule(
            BLOCK, make_random_text("abé.*?", 3), "/" + make_random_text("ab中/*?", 0)
        )
        for _ in range(120)
    ]
    urls = [
        (make_random_text("abé.", 0), "/" + make_random_text("ab中/", 0))
        for _ in range(3000)
    ]

    def find_first_match(host, path):
        matches = [
            fnmatchcase(f".{host}", f"*.{rule.host}")
            and fnmatchcase(path, f"{rule.path}*")
            for rule in rules
        ]
        return [*matches, True].index(True)

    actual = (
        GlobAutomaton(rules)
        .first_fitting([f".{host}#{path}".encode() for host, path in urls])
        .tolist()
    )
    assert actual == [find_first_match(*url) for url in urls]
    assert len(set(actual)) > 20


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    expected = {
        "https://WWW.Example.ORG/en/12?x=/es/": ("example.org/en/1", BLOCK),
        "https://example.org/en/21": ("org/", ALLOW),
        "https://example.org/ES/": ("org/", ALLOW),
        "https://notexample.org/es/": ("org/", ALLOW),
        "https://casino.example.org/": ("org/", ALLOW),
        "https://example.org": (None, ALLOW),
        "https://a.com/de/#://b.org/": ("com/de/", BLOCK),
        "https://a.com?/de/": (None, ALLOW),
        "https://a.net/x.com/de/casino": (None, ALLOW),
        "https://ÄCASINO.net": ("*casino*", BLOCK),
        "://com/fr/\n" + "x" * 20_000: ("com/fr/", ALLOW),
        "example.org/es/": (None, ALLOW),
        "": (None, ALLOW),
        None: (None, ALLOW),
    }
    rows = [*enumerate(expected), (0, next(iter(expected))), (None, None)]
    result_df = evaluate_url_rules(make_pages(spark, rows), SITE_RULES + HOST_BLOCKLIST)
    actual = collect_sorted(
        result_df, "page_id", "host", "path", "written_rule", "verdict"
    )
    assert actual == sort_rows(
        (page_id, *plain.split_host_and_path(url), *expected[url])
        for page_id, url in rows
    )


def test_url_canonicalization_prevents_rule_bypass(spark):
    # The username and password are dummy test credentials.
    expected = {
        "http://a.example:8080/é/": ("a.example/é/", BLOCK),
        "http://me:secret@A.example./é/x": ("a.example/é/x", BLOCK),
        "http://%41.example/%c3%a9/%7e%2f%ff%": ("a.example/é/~%2F%FF%", BLOCK),
        "http://a.example/open/../../%2E//é/.": ("a.example/é/", BLOCK),
        "http://a.example/é/..": ("a.example/", ALLOW),
        "http://a.example@c.example/é/": ("c.example/é/", ALLOW),
        "http://b.example?q": ("b.example/", BLOCK),
        "http://[::1]:80": ("[::1]/", ALLOW),
        None: ("", ALLOW),
    }
    rules = [
        UrlRule(BLOCK, "a.example", "/é/"),
        UrlRule(ALLOW, "a.example", "/open/"),
        UrlRule(BLOCK, "b.example"),
    ]
    result_df = evaluate_url_rules(
        make_pages(spark, list(enumerate(expected))), rules
    ).orderBy("page_id")
    assert [(row.canonical, row.verdict) for row in result_df.collect()] == list(
        expected.values()
    )


def test_url_verdicts_prioritizes_site_rules_on_raw_url(spark, tmp_path):
    expected = {
        "http://example.org/es/../x": ("example.org/es/", BLOCK, None),
        "http://example.org/x/../es/": ("org/", ALLOW, None),
        "http://example.org:80/es/": (None, BLOCK, "example.org/es/"),
        "http://example.org": (None, ALLOW, None),
        "http://casino.net/": (None, BLOCK, "*casino*"),
        None: (None, ALLOW, None),
    }
    make_pages(spark, list(enumerate(expected))).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected_rows = [
        (page_id, *plain.split_host_and_path(url), *expected[url])
        for page_id, url in enumerate(expected)
    ]
    assert collect_sorted(url_verdicts(spark, str(tmp_path))) == expected_rows


def test_ties_resolve_to_block_and_unmatched_urls_use_default(spark):
    page_df = make_pages(spark, [(1, "http://a.net/")])
    assert collect_sorted(
        evaluate_url_rules(page_df, [UrlRule(ALLOW, "net"), UrlRule(BLOCK, "n?t")]),
        "verdict",
    ) == [(BLOCK,)]
    assert collect_sorted(
        evaluate_url_rules(page_df, [], BLOCK), "rule", "verdict"
    ) == [(None, BLOCK)]
    assert evaluate_url_rules(make_pages(spark, []), SITE_RULES).collect() == []


def test_rejects_rule_with_relative_path():
    with pytest.raises(ValueError, match="absolute"):
        UrlRule(BLOCK, "org", "es/")
