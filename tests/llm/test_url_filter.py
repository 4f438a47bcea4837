"""Check the URL models against a reference Witten-Bell model. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import lit, md5, pmod, unhex, xxhash64

from tests.llm.support import SCHEMAS, table, with_conflicting_columns
from tradeloom.llm import url_filter
from tradeloom.llm.calibration import BINS_PER_UNIT
from tradeloom.llm.url_filter import Rule

TOPICS = {
    "allow": ["science", "library", "history"],
    "block": ["casino", "jackpot", "xxx-777"],
}
RULES = [Rule(verdict, f"{verdict}.test") for verdict in TOPICS]


def steps(url: str, order: int) -> list[tuple[str, str]]:
    padded = "\x02" * order + url.lower() + "\x03"
    return [
        (padded[i : i + order], padded[i + order]) for i in range(len(padded) - order)
    ]


def fit_reference_model(training_urls: list[str], order: int) -> Callable[[str], float]:
    next_char_counts = defaultdict(Counter)
    for context, character in (
        step for training_url in training_urls for step in steps(training_url, order)
    ):
        for length in range(order + 1):
            next_char_counts[context[order - length :]][character] += 1

    def log_prob(context: str, character: str) -> float:
        prob = 1 / 256
        for length in range(order + 1):
            if counts := next_char_counts[context[order - length :]]:
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    return lambda url: fmean(log_prob(*step) for step in steps(url or "", order))


@pytest.mark.parametrize("order", [0, 3])
def test_scores_match_brute_force(spark, order):
    allowed = ["http://a.test/news", "http://b.test/new"]
    blocked = ["http://w1n.test/$$", "\n"]
    rows = [(url, "allow") for url in allowed] + [(url, "block") for url in blocked]
    model = url_filter.fit_url_model(
        table(spark, rows, "url string, ruling string"), order
    )
    test_urls = ["HTTP://A.test/$", "", "\U0001f600\né", *allowed]
    urls = table(spark, zip(test_urls), "url string").withColumn(
        "url_key", unhex(md5("url"))
    )
    scored_df = (
        url_filter.score_urls(urls, model)
        .join(urls, "url_key")
        .select("url", "log_ratio")
    )
    allow_model = fit_reference_model(allowed, order)
    block_model = fit_reference_model(blocked, order)
    expected = {url: allow_model(url) - block_model(url) for url in test_urls}
    assert dict(scored_df.collect()) == pytest.approx(expected, abs=1e-8)


def test_model_classifies_hosts_without_matching_rule(spark):
    rng = random.Random(11)

    def generate_url(verdict: str, host: str) -> str:
        return f"http://{host}/{'/'.join(rng.choices(TOPICS[verdict], k=3))}/{rng.random()}"

    matched = [
        (0, generate_url(verdict, f"{verdict}.test"))
        for verdict in TOPICS
        for _ in range(100)
    ]
    unmatched = [
        (n, generate_url(verdict, "new.example"))
        for n, verdict in enumerate(list(TOPICS) * 30, 1)
    ]
    pages = with_conflicting_columns(
        table(spark, matched + unmatched * 2, SCHEMAS["pages"])
    )
    classified_df = url_filter.filter_urls(pages, RULES)
    rows = classified_df.filter("rule IS NULL").collect()
    assert Counter((row.page_id % 2, row.verdict) for row in rows) == {
        (1, "allow"): 60,
        (0, "block"): 60,
    }


def test_falls_back_to_rules_without_allowed_examples(spark):
    rows = [(1, "http://a.test/"), (2, "http://b.test/"), (None, None)]
    pages = table(spark, rows, SCHEMAS["pages"])
    classified_df = url_filter.filter_urls(
        pages, [Rule("allow", "a.test"), Rule("block", "a.test")]
    )
    verdicts = dict(classified_df.select("page_id", "verdict").collect())
    assert verdicts == {1: "block", 2: "allow", None: "allow"}


def test_hot_keys_are_salted_and_threshold_minimizes_error(shuffling, salted_shares):
    rng = random.Random(12)
    words = [*TOPICS["allow"], *TOPICS["block"]]

    def generate_url(host: str) -> str:
        weights = [3, 3, 3, 2, 2, 2] if host == "allow" else [2, 2, 2, 3, 3, 3]
        return f"http://{host}.test/{'/'.join(rng.choices(words, weights, k=30))}/{rng.random()}"

    labels = {generate_url(host): host for host in ["allow", "block", "new"] * 60}
    rows = enumerate([*labels, *[generate_url("new"), None] * 1_500])
    pages = table(shuffling, rows, SCHEMAS["pages"])
    classified_df = url_filter.filter_urls(pages, RULES, order=2).join(pages, "page_id")
    held_out = pmod(xxhash64("url"), lit(5)) == 0
    rows = (
        classified_df.withColumn("held_out", held_out)
        .drop("page_id")
        .distinct()
        .collect()
    )
    assert len(rows) == 182 and set(salted_shares) == {
        "context",
        "gram",
        "window",
        "url_key",
    }
    assert max(salted_shares.values()) < 1 / 3

    training_sets = [
        [row.url for row in rows if labels.get(row.url) == verdict and not row.held_out]
        for verdict in TOPICS
    ]
    allow_model, block_model = (fit_reference_model(urls, 2) for urls in training_sets)
    for row in rows:
        assert row.log_ratio == pytest.approx(
            allow_model(row.url) - block_model(row.url), abs=1e-8
        )
        assert row.rule or (row.verdict == "block") == (row.log_ratio < row.threshold)
    allow_scores, block_scores = (
        np.array(
            [
                row.log_ratio
                for row in rows
                if row.held_out and row.rule == f"{verdict}.test/"
            ]
        )
        for verdict in TOPICS
    )
    thresholds = [rows[0].threshold, *np.arange(-1, 1, 1 / BINS_PER_UNIT)]
    errors = [
        (allow_scores < threshold).mean() + (block_scores >= threshold).mean()
        for threshold in thresholds
    ]
    assert errors[0] == pytest.approx(min(errors)) and errors[0] < 0.5
