"""Tests for URL filtering with listed and mined rules. All URLs are synthetic."""

import random
import re
from itertools import combinations

from streakline.llm.queries import url_verdicts
from streakline.llm.recipe import URL_RULES, build_listed_url_rules
from streakline.llm.url_filter import classify_urls, mine_url_rules
from tests.llm.support import (
    get_physical_plan,
    stored,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows

LABELLED_URL_SCHEMA = "url string, unwanted boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "://",
    "https://example.com",
    "https://example.com?next=/en/",
    "https://com/",
    "HTTPS://WWW.Example.COM/en/Page#top",
    "https://a.www.example.com/en/",
    "https://awww.example.com/en/1?u=http://b.net/es/",
    "https://notexample.com/en/",
    "https://example.com/EN/",
    "https://example.com/en",
    "https://example.com:8080/en/",
    "https://user@ÄB.example.net/es/\nline",
    "https://internet/fr/",
    "https://.net/fr/99999999999999999999999",
    "https://" + "a." * 20_000 + "net/fr/" + "b/" * 20_000,
]


def evaluate_listed_rules(url: str | None) -> tuple:
    """Return the host, path, longest matching rule and verdict by checking every listed rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    raw_host, slash, path = host_and_path.partition("/")
    host, path = raw_host.encode().lower().decode(), slash + path
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def assert_listed_rules_hold(verdicts_df, pages: list[tuple]) -> None:
    rows = verdicts_df.collect()
    listed_verdicts = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert_same_rows(
        listed_verdicts,
        [(page_id, *evaluate_listed_rules(url)) for page_id, url in pages],
    )
    unmatched_rows = [row for row in rows if not row.rule]
    assert all(
        row.verdict == ("block" if row.mined_rule else "allow")
        for row in unmatched_rows
    )


def test_mines_minimal_itemsets_meeting_support_and_confidence(spark):
    rng, examples = random.Random(9), []
    vocabulary = ["bonus", "casino", "free", "news", "pills", "win"]
    for _ in range(600):
        tokens = {token for token in vocabulary if rng.random() < 0.4}
        is_spam = (
            "pills" in tokens
            or {"casino", "bonus"} <= tokens
            or {"free", "win", "news"} <= tokens
        )
        examples.append((tokens, is_spam != (rng.random() < 0.03)))
    expected = []
    for items in (
        items for size in range(1, 7) for items in combinations(vocabulary, size)
    ):
        labels = [label for tokens, label in examples if tokens >= set(items)]
        is_minimal = not any(
            set(rule_items) < set(items) for rule_items, *_ in expected
        )
        if is_minimal and sum(labels) >= 12 and sum(labels) / len(labels) >= 0.9:
            expected.append((items, sum(labels) / 600, sum(labels) / len(labels)))

    rows = [
        (f"http://{n}/{'-'.join(tokens)}", label)
        for n, (tokens, label) in enumerate(examples)
    ]
    rows += [*rows[:1] * 300, (None, True), ("http://x/win", None)]
    labelled_df = table(spark, rows, LABELLED_URL_SCHEMA)
    rules_df = mine_url_rules(
        add_conflicting_columns(labelled_df, "tokens id items"), min_support=0.02
    )
    assert len(expected) >= 3
    assert_same_rows(
        rules_df.select("items", "support", "confidence"),
        [
            ([f"path:{token}" for token in items], *metrics)
            for items, *metrics in expected
        ],
    )


def test_mined_rules_block_only_when_no_listed_rule_matches(spark):
    # The URLs share 60 tokens, far too many to enumerate every subset.
    suffix = "/".join(a + b for a in "abcdef" for b in "ghijklmnop")
    spam_rows = [
        (f"http://casino.example.org/bonus/{n}/{suffix}", True) for n in range(30)
    ]
    benign_rows = [
        (f"http://{host}.example.org/{path}/{n}/{suffix}", False)
        for host, path in (("casino", "history"), ("bank", "bonus"))
        for n in range(30)
    ]
    mined_rules_df = mine_url_rules(
        table(spark, spam_rows + benign_rows, LABELLED_URL_SCHEMA)
    )
    urls = [
        "http://CASINO.test/x/Bonus",
        "http://casino.test/x",
        "http://casino.com/bonus",
        None,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[0])]
    pages_df = add_conflicting_columns(
        table(spark, rows, "page_id long, url string"), "host rule tokens verdict"
    )
    verdicts_df = classify_urls(pages_df, build_listed_url_rules(spark), mined_rules_df)
    rule = "host:casino path:bonus"
    assert collect_sorted_rows(
        verdicts_df.select("page_id", "verdict", "mined_rule")
    ) == [
        *((page_id, "block", rule) for page_id in (None, 0, 0)),
        (1, "allow", None),
        (2, "allow", rule),
        (3, "allow", None),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_mines_rule_from_least_predictive_tokens_of_long_urls(spark):
    strong_tokens = [letter * 2 for letter in "bcdefghijklmnopqrstu"]
    weak_tokens = ["a", "m", "z"]
    spam_rows = [
        (f"http://{n}/{'-'.join(strong_tokens + weak_tokens)}", True) for n in range(10)
    ]
    benign_rows = [
        (f"http://{n}/{a}-{b}", False)
        for a, b in combinations(weak_tokens, 2)
        for n in range(10)
    ]
    assert_same_rows(
        mine_url_rules(
            table(spark, spam_rows + benign_rows, LABELLED_URL_SCHEMA)
        ).select("items", "support"),
        [
            ([f"path:{token}" for token in items], 0.25)
            for items in [weak_tokens, *zip(strong_tokens)]
        ],
    )


def test_edge_case_urls_use_longest_matching_listed_rule(spark, tmp_path):
    pages = [*enumerate(EDGE_CASE_URLS)]
    assert_listed_rules_hold(
        url_verdicts(spark, write_corpus(tmp_path, pages=pages)), pages
    )


def test_classifies_every_page_in_sample_data(spark, sample_dir):
    pages = stored(sample_dir, "pages", "page_id", "url")
    assert_listed_rules_hold(url_verdicts(spark, sample_dir), pages)


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert url_verdicts(spark, write_corpus(tmp_path)).isEmpty()
