"""Tests for URL filtering. All hosts are fictitious and use domains reserved for examples."""

from random import Random

from quoteloom.llm.recipe import URL_RULES
from quoteloom.llm.tables import PAGES
from quoteloom.llm.url_filter import (
    label_urls,
    train_url_model,
    with_url_rule,
    with_url_decision,
)
from quoteloom.tables import Table
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    WORDS,
    assert_columns_preserved,
    uses_python_udf,
    count_shuffles,
    with_colliding_columns,
)

LABELLED_URLS = Table("labelled", ("url string", "blocked boolean"))

EXPECTED_URL_PARTS = {
    None: ("", "", None, None),
    "example.org/es/": ("", "", None, None),
    "http://": ("", "", None, None),
    "HTTP://WWW.Éxample.ORG/Es/?a=/b": ("www.Éxample.org", "/Es/", "org/", "allow"),
    "https://example.org": ("example.org", "", None, None),
    "https://example.org?x/es/": ("example.org", "", None, None),
    "https://example.org/es/#a?b": ("example.org", "/es/", "example.org/es/", "block"),
    "https://a.b.example.org/en/12": (
        "a.b.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://org/": ("org", "/", "org/", "allow"),
    "https://example.com/de/\n://other/": (
        "example.com",
        "/de/\n://other/",
        "com/de/",
        "block",
    ),
    "https://example.com:80/de/": ("example.com:80", "/de/", None, None),
}


def make_pages_df(spark, urls):
    return with_colliding_columns(make_df(spark, PAGES, [{"url": url} for url in urls]))


def generate_labelled_urls(rng: Random, count: int) -> list[dict]:
    """Generate labelled URLs, half of them blocked and containing a spam keyword in the host or path."""
    rows = []
    for i in range(count):
        blocked = i % 2 == 0
        parts = [
            rng.choice(WORDS),
            rng.choice(["casino", "pills"] if blocked else ["garden", "library"]),
        ]
        rng.shuffle(parts)
        url = f"https://{rng.choice(WORDS)}{parts[0]}.example/{parts[1]}/{i}"
        rows.append({"url": url, "blocked": blocked})
    return rows


def test_parses_urls_and_applies_longest_matching_rule(spark):
    matched_df = with_url_rule(make_pages_df(spark, EXPECTED_URL_PARTS), URL_RULES)
    assert collect_rows(matched_df, "host", "path", "rule", "verdict") == list(
        EXPECTED_URL_PARTS.values()
    )


def test_labels_use_whole_word_host_matches_before_rules(spark):
    labels = {
        "x://big-casino.example.org/": True,
        "x://casinos.example.org/": False,
        "x://example.com/de/": True,
    }
    labels |= {"x://example.net/": False, None: False}
    assert_same_rows(
        label_urls(make_pages_df(spark, labels), URL_RULES, ["casino"]), labels.items()
    )
    assert label_urls(make_pages_df(spark, labels), URL_RULES, most=2).count() == 2


def test_model_classifies_held_out_urls_and_rules_take_precedence(spark):
    rng = Random(3)
    training_rows = generate_labelled_urls(rng, 600) + [
        {"url": None, "blocked": False},
        {"url": "x://unlabelled", "blocked": None},
    ]
    model = train_url_model(
        make_df(spark, LABELLED_URLS, training_rows * 2), max_examples=300
    )
    held_out_rows = generate_labelled_urls(rng, 200)
    decisions_df = with_url_decision(
        make_df(spark, LABELLED_URLS, held_out_rows), model
    )
    assert (
        sum(
            blocked == (verdict == "block")
            for blocked, verdict in collect_rows(decisions_df, "blocked", "verdict")
        )
        >= 198
    )

    long_path = "/é😀" * 50_000
    urls = [
        "x://casino.example.org/pills",
        f"x://casino.example{long_path}/pills/casino/",
        None,
        None,
    ]
    decisions_df = with_url_decision(make_pages_df(spark, urls), model, URL_RULES)
    rule_match_row, long_url_row, first_null_row, second_null_row = collect_rows(
        decisions_df, "verdict", "block_probability"
    )
    assert (
        rule_match_row[0] == "allow"
        and rule_match_row[1] > 0.9
        and long_url_row[0] == "block"
        and first_null_row == second_null_row
    )
    assert not uses_python_udf(decisions_df) and count_shuffles(decisions_df) == 0
    assert_columns_preserved(decisions_df, "host", "path", "rule", "verdict")


def test_model_without_labels_allows_urls_with_neutral_probability(spark):
    decisions_df = with_url_decision(
        make_pages_df(spark, ["x://casino.example/"]),
        train_url_model(make_df(spark, LABELLED_URLS, [])),
    )
    assert collect_rows(decisions_df, "verdict", "block_probability") == [
        ("allow", 0.5)
    ]
