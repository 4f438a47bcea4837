"""Test the containment search against a brute-force comparison of all item-document pairs."""

import random
import unicodedata

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    corpus,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records
from tradeloom.llm import staging
from tradeloom.llm.decontamination import find_leaks


def words_in(text: str | None) -> list[str]:
    chars = (
        c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower()
    )
    return "".join(chars).split()


def reference_leaks(documents: dict, items: dict, percent: int = 75) -> list[tuple]:
    leaks = []
    texts = {key: f" {' '.join(words_in(text))} " for key, text in documents.items()}
    for item_id, words in zip(items, map(words_in, items.values())):
        ngrams = {
            f" {' '.join(words[i : i + 5])} "
            for i in range(max(len(words) - 4, bool(words)))
        }
        for doc_id, text in texts.items():
            if ngrams and 100 * (
                overlap := sum(ngram in text for ngram in ngrams)
            ) >= percent * len(ngrams):
                leaks.append(
                    (doc_id, item_id, overlap / len(ngrams), overlap, len(ngrams))
                )
    return leaks


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_leaks_match_brute_force_across_text_lengths(spark, percent):
    rng = random.Random(percent)
    template = "which one of the following statements is true "
    items = [
        template + generate_text(rng, n) for n in (0, 1, 4, 12, 27, 28, 60, 200)
    ] + EDGE_CASE_TEXTS[:6]
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(rng, 60_000)} {items[3].upper()}"]
    for _ in range(150):
        words = rng.choice(items[:8]).split()
        passage = " ".join(words[: round(len(words) * rng.uniform(0.3, 1.2))])
        texts.append(f"{generate_text(rng, rng.choice([0, 5, 300]))}\n{passage}")
    documents = dict(enumerate(texts))
    items = dict(enumerate([*items, items[4]]))
    benchmark_df = with_conflicting_columns(
        table(spark, [*items.items()] * 2, SCHEMAS["benchmark"])
    )
    rows = [*documents.items(), *documents.items(), (None, items[5])]
    leaks_df = find_leaks(corpus(spark, rows), benchmark_df, threshold=percent / 100)
    assert_same_rows(
        collect_records(leaks_df), reference_leaks(documents, items, percent)
    )


def test_item_split_across_rows_with_same_id_does_not_match(spark):
    words = generate_text(random.Random(0), 40).split()
    documents_df = corpus(spark, [(1, " ".join(words[:24])), (1, " ".join(words[16:]))])
    benchmark_df = table(spark, [(7, " ".join(words))], SCHEMAS["benchmark"])
    assert find_leaks(documents_df, benchmark_df).isEmpty()


def test_short_and_quoted_items_are_found_inside_long_documents(spark):
    question = "What is the tallest tree that grows on this island?"
    items = ["Zanzibar", "twelve 12", "name the moon", "who wrote Moby Dick", question]
    templates = ["{}", '"{}"', '{{"question":"{}"}}', "<b>{}</b>,"]
    filler = generate_text(random.Random(1), 2_000)
    texts = [
        f"{filler} {template.format(item)} {filler}"
        for template in templates
        for item in items
    ]
    texts.append("Zanzibars, twelve 120, name the full moon; who wrote Moby")
    benchmark_df = table(spark, enumerate(items), SCHEMAS["benchmark"])
    leaks = collect_records(find_leaks(corpus(spark, texts), benchmark_df))
    assert {(row["doc_id"], row["item_id"]) for row in leaks} == {
        (i, i % 5) for i in range(20)
    }
    assert_same_rows(
        leaks, reference_leaks(dict(enumerate(texts)), dict(enumerate(items)))
    )
    filtered_df = find_leaks(corpus(spark, texts), benchmark_df, least_words=3)
    assert_same_rows(
        collect_records(filtered_df), [row for row in leaks if row["item_id"] >= 2]
    )


def test_large_benchmark_prefilters_hashes_and_salts_hot_keys(
    shuffling, salted_shares, monkeypatch
):
    prefilter = staging.possible_matches
    pass_rates = []

    def prefilter_spy(df, *args):
        candidates_df = prefilter(df, *args)
        pass_rates.append(candidates_df.count() / df.count())
        return candidates_df

    monkeypatch.setattr(staging, "possible_matches", prefilter_spy)
    rng = random.Random(2)
    items = {
        i: f"pick the best answer to this {generate_text(rng, 6)}" for i in range(60)
    }
    texts = {
        i: f"{generate_text(rng, 150)} {items[i % 60 * (i % 3 == 0)]}"
        for i in range(4_000)
    }
    benchmark_df = table(shuffling, items.items(), SCHEMAS["benchmark"])
    leaks_df = find_leaks(corpus(shuffling, texts.items()), benchmark_df)
    assert_same_rows(collect_records(leaks_df), reference_leaks(texts, items))
    assert (
        pass_rates[0] < 0.1
        and salted_shares["set_id"] < 1 / 3
        and salted_shares["hash"] < 1 / 3
    )
