"""Test wildcard URL rule matching against regex and SQL reference implementations."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import queries
from riskframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    WildcardAutomaton,
    classify_urls,
)
from tests.comparison import assert_tables_equal, run_sql, get_sql_path
from tests.helpers import create_df
from tests.llm import corpora

PATTERN_STRATEGY = st.builds(
    "{}/{}{}".format,
    st.text("ab.*", max_size=4),
    st.text("aé/*", max_size=5),
    st.sampled_from(["", "$"]),
)
URL_STRATEGY = st.builds(
    ".{}/{}".format, st.text("ab.", max_size=6), st.text("aé/.", max_size=7)
)


def matches_pattern(pattern: str, url: str) -> bool:
    host, _, path = pattern.partition("/")
    path = path[:-1] if path.endswith("$") else f"{path}*"
    host = re.escape(host).replace(r"\*", "[^/]*")
    path = re.escape(path).replace(r"\*", ".*")
    return bool(re.fullmatch(rf"[^/]*\.{host}/{path}", url))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 70),
    st.lists(PATTERN_STRATEGY, max_size=25),
    st.lists(URL_STRATEGY, min_size=1, max_size=12),
)
def test_automaton_matches_regex_across_machine_word_boundaries(
    padding, patterns, urls
):
    patterns = ["x" * padding + "x/", *patterns]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if matches_pattern(pattern, url)),
            -1,
        )
        for url in urls
    ]
    assert WildcardAutomaton(patterns).first_fit(pa.array(urls)).tolist() == expected


def test_rule_ties_extra_columns_and_empty_input(spark):
    rules = Rule(ALLOW, "a.test/*"), Rule(BLOCK, "*.test/x"), Rule(ALLOW, "test/")
    urls = ("http://a.test/x",), ("http://a.test/x",), ("http://b.other/",)
    pages = corpora.with_conflicting_columns(create_df(spark, "url string", *urls))
    results = classify_urls(pages, rules, default=BLOCK).collect()
    assert [(row.rule, row.verdict) for row in results] == [("*.test/x", BLOCK)] * 2 + [
        (None, BLOCK)
    ]
    corpora.assert_conflicting_columns_preserved(results)
    assert not classify_urls(pages.limit(0), []).count()
    with pytest.raises(ValueError):
        Rule(ALLOW, "no-path")


def test_normalization_blocks_equivalent_urls(spark):
    # Synthetic URLs, one with fake credentials.
    blocked = [
        "http://a.test:8080/día/x",
        "http://someone:word@A.TEST./día/",
        "http://%41.test/%64%c3%ada/x",
        "http://a.test//open/./%2E%2E/../día/x/..",
        "http://a.test/" + "x/" * 20_000 + "../" * 20_000 + "día/",
        "http://b.test?no-path",
    ]
    allowed = [
        "http://b.test@c.test/",
        "http://a.test/día%2Fx",
        "http://a.test/día/../x",
        "",
        None,
    ]
    rules = Rule(BLOCK, "a.test/día/"), Rule(BLOCK, "b.test/")
    pages = create_df(spark, "url string", *((url,) for url in blocked + allowed))
    verdicts = {row.url: row.verdict for row in classify_urls(pages, rules).collect()}
    assert verdicts == dict.fromkeys(blocked, BLOCK) | dict.fromkeys(allowed, ALLOW)
    unnormalized = classify_urls(pages, rules, normalize=False).collect()
    assert [row.url for row in unnormalized if row.verdict == BLOCK] == [
        "http://a.test/día/../x"
    ]


def test_edge_case_urls_match_reference_sql(spark, tmp_path):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "HTTP://WWW.Example.ORG/es/x?y=/en/1#z",
        "http://notexample.org/es/",
        "http://example.org/ES/",
        "http://example.org:80/es/",
        "http://example.org?/es/",
        "http://a.net/?to=http://example.org/es/",
        "http://a.net/.example.org/es/",
        "http://É.com/de/\n",
        "http://ads.example.net/setup.exe",
        "http://example.org/en/1" + "9" * 20_000,
    ]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    expected = run_sql(get_sql_path(queries.url_verdicts).read_text(), str(tmp_path))
    assert_tables_equal(queries.url_verdicts(spark, str(tmp_path)).toArrow(), expected)


def test_sample_pages_match_reference_sql(spark, large_dir):
    expected = run_sql(get_sql_path(queries.url_verdicts).read_text(), large_dir)
    assert_tables_equal(queries.url_verdicts(spark, large_dir).toArrow(), expected)
