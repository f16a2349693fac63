"""Tests for rule-based and vocabulary-based URL filtering. All URLs are synthetic."""

import pytest

from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import make_df, collect_tuples
from tillbook.llm.queries import SITE_RULES, read_corpus_table, url_verdicts
from tillbook.llm.url_filter import Rule, Vocabulary, classify_urls

URL_RULE_CASES = {
    "http://WWW.Example.COM/en/#/?": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://casino.example.com/de/": ("casino.example.com", "/de/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://É.example.net/es/1": ("É.example.net", "/es/1", "net/es/", "block"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "a://net/fr/\nb://example.org/": (
        "net",
        "/fr/\nb://example.org/",
        "net/fr/",
        "block",
    ),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages(session, urls):
    return make_df(session, "page_id bigint, url string", list(enumerate(urls)))


def test_longest_matching_rule_takes_precedence(session):
    pages_df = make_pages(session, URL_RULE_CASES)
    verdicts_df = classify_urls(pages_df, SITE_RULES)
    assert collect_tuples(verdicts_df, "host", "path", "rule", "verdict") == list(
        URL_RULE_CASES.values()
    )
    assert_matches_sql(verdicts_df, "url_rules", pages=pages_df)


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(session):
    expected_verdicts = {
        "http://best-CASINO24.example/": "block",
        "http://a.example/?q=%63asino": "block",
        "http://specialist.example/essex/alphabets": "allow",
        "http://cheap-pills.example/": "block",
        "http://pills.example/pills/pills": "allow",
        "http://free.example/farm": "allow",
        "http://a.example/" + "x/" * 200_000 + "adult": "block",
    }
    verdicts_df = classify_urls(make_pages(session, expected_verdicts))
    assert collect_tuples(verdicts_df, "verdict") == [
        (verdict,) for verdict in expected_verdicts.values()
    ]


def test_custom_vocabulary_reports_overlapping_matches(session):
    vocabulary = Vocabulary(
        ["Bad"], {"a-b": 2.0, "b-c": 0.25, "c": 0.25}, min_soft_terms=3
    )
    verdicts_df = classify_urls(
        make_pages(session, ["a-b-c", "a-b", "bad"]), vocabulary=vocabulary
    )
    assert collect_tuples(
        verdicts_df, "verdict", "strict_terms", "soft_terms", "soft_weight"
    ) == [
        ("block", [], ["a-b", "b-c", "c"], 2.5),
        ("allow", [], ["a-b"], 2.0),
        ("block", ["bad"], [], 0.0),
    ]


def test_handles_rule_ties_duplicates_conflicting_columns_and_empty_input(session):
    rules = [Rule("block", "example"), Rule("allow", "example")]
    pages_df = make_df(
        session, "page_id bigint, url string", [(None, "http://a.example/")] * 2
    )
    verdicts_df = classify_urls(
        with_conflicting_columns(pages_df, "VERDICT", "host"), rules, Vocabulary((), {})
    )
    assert (
        collect_tuples(verdicts_df, "doc", "host", "verdict")
        == [("mine", "a.example", "block")] * 2
    )
    assert classify_urls(make_pages(session, [])).collect() == []
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages_df, [Rule("maybe", "example")])


def test_query_matches_reference_sql(session, corpus_dir):
    pages_df = read_corpus_table(session, corpus_dir, "pages")
    assert_matches_sql(url_verdicts(session, corpus_dir), "url_rules", pages=pages_df)
