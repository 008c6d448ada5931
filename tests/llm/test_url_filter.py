from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm.queries import URL_RULES
from cohortloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    RuleTrie,
    classify_urls,
    read_rules,
)
from tests.llm.corpus import documents, collect_row_counts

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("xy/", max_size=4).map("/".__add__)

# These URLs are synthetic.
CASES = {
    "https://WWW.Example.ORG/es/1?q": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "https://example.org/es": ("example.org", "/es", "org/", ALLOW),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        BLOCK,
    ),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://example.org?to=http://a.com/de/": ("example.org", "", None, ALLOW),
    "x://É.com/de/\n"
    + "a/" * 50_000: ("É.com", "/de/\n" + "a/" * 50_000, "com/de/", BLOCK),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
def test_trie_returns_longest_matching_rule(rules, host, path):
    matching_rules = [
        (len(rule.host + rule.path), rule.verdict)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    actual = RuleTrie(rules).longest_match(host, path)
    assert (actual and (len(actual[0]), actual[1])) == max(matching_rules, default=None)


def test_classifies_known_and_edge_case_urls(spark):
    rows = [(None, None, url, 1) for url in CASES] * 2
    classified_df = classify_urls(
        documents(spark, rows, "url string, verdict int"), URL_RULES
    )
    expected = Counter({(url, *result): 2 for url, result in CASES.items()})
    assert (
        collect_row_counts(classified_df, "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_reads_rules_from_table_and_applies_default_block(spark):
    rule_rows = [
        (ALLOW, "A.org", None),
        (ALLOW, "A.org", None),
        (None, "b.org", "/"),
        (ALLOW, None, "/"),
    ]
    rules = read_rules(
        spark.createDataFrame(rule_rows, "verdict string, host string, path string")
    )
    pages = documents(
        spark, [(1, "", "http://a.org"), (2, "", "http://b.org/")], "url string"
    )
    verdicts = collect_row_counts(
        classify_urls(pages, rules, BLOCK), "doc_id", "verdict"
    )
    assert sorted(verdicts) == [(1, ALLOW), (2, BLOCK)]
    assert classify_urls(pages.limit(0), []).count() == 0


@pytest.mark.parametrize(
    "rule", [("deny", "a", ""), (ALLOW, "", "/"), (ALLOW, "a", "x")]
)
def test_rejects_malformed_rules(rule):
    with pytest.raises(ValueError):
        RuleTrie([rule])
