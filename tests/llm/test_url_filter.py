"""Tests for URL filtering. All URLs are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

from flowline.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

LABELLED_URL_SCHEMA = "url string, blocked int"
RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "a.test", "/"),
    UrlRule(ALLOW, "test", "/ok"),
]


def generate_labelled_urls(count):
    for n in range(count):
        name, page = words(2, n)
        host = f"{name}-jackpot" if n % 6 == 0 else name
        folder = "warez" if n % 6 == 1 else "articles"
        yield f"https://{host}.example.org/{folder}/{page}", int(n % 6 < 2)


@pytest.fixture(scope="module")
def model(spark):
    noisy_rows = [
        (None, 1),
        ("http://x.test/", None),
        ("http://y.test/", 0),
        ("http://y.test/", 1),
    ]
    return fit_url_model(
        create_df(
            spark, LABELLED_URL_SCHEMA, [*generate_labelled_urls(240), *noisy_rows]
        ),
        max_examples=200,
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "HTTP://M.Example.NET/en/A?x=/de/#y",
            "m.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?to=http://a.test/", "example.net", "", None, ALLOW),
        ("x://Ü.telnet/\n://b", "Ü.telnet", "/\n://b", None, ALLOW),
        ("http://a.test/ok", "a.test", "/ok", "a.test/", BLOCK),
        ("example.net/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    classified_df = classify_urls(
        create_df(spark, "url string", [row[:1] for row in expected]), None, RULES
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_model_classifies_held_out_urls_by_host_and_path(spark, model):
    classified_df = classify_urls(
        create_df(spark, LABELLED_URL_SCHEMA, list(generate_labelled_urls(480))[240:]),
        model,
    )
    assert "Python" not in get_physical_plan(classified_df)
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())


def test_edge_case_rows_are_scored_and_rules_override_model(spark, model):
    urls = [
        None,
        "",
        "://",
        "://",
        "x://a/" + "ab" * 50_000,
        "http://a-jackpot.test/ok/warez/",
    ]
    urls_df = add_conflicting_columns(
        create_df(spark, "url string", [(url,) for url in urls])
    )
    rows = classify_urls(urls_df.withColumn("host", lit(1)), model, RULES).collect()
    assert [row.url for row in rows] == urls
    assert (
        len({row.block_score for row in rows[:4]}) == 1
        and 0 <= rows[4].block_score <= 1
    )
    assert rows[5].block_score > 0.5 and rows[5].verdict == ALLOW
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_and_single_class_input(spark, model):
    empty_df = create_df(spark, LABELLED_URL_SCHEMA, [])
    allowed_df = create_df(spark, LABELLED_URL_SCHEMA, [("http://a.org/", 0)])
    assert fit_url_model(empty_df) is None
    assert classify_urls(empty_df, model, RULES).count() == 0
    assert classify_urls(allowed_df, fit_url_model(allowed_df)).first().verdict == ALLOW
