"""Test token attribution against a brute-force comparison of every token with every section."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    load_reference_tokenizer,
    generate_text,
    table,
    tokenizer_path,
)
from tests.support import collect_records
from tradeloom.llm import token_counts
from tradeloom.llm.text import text_or_empty

SECTIONED_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def reference_token_shares(offsets, sections, rule) -> list[float]:
    shares = [0.0] * len(sections)
    for token_start, token_end in offsets:
        lengths = (
            min(token_end, end) - max(token_start, start) for _, start, end in sections
        )
        overlaps = {index: n for index, n in enumerate(lengths) if n > 0}
        if rule == "proportional":
            for index, n in overlaps.items():
                shares[index] += n / sum(overlaps.values())
        elif overlaps:
            largest = max(overlaps, key=overlaps.get)
            shares[
                {"first": min(overlaps), "last": max(overlaps), "largest": largest}[
                    rule
                ]
            ] += 1
    return shares


@pytest.mark.parametrize(
    ("rule", "name"),
    [
        *((rule, "byte_bpe_50k.json") for rule in token_counts.ATTRIBUTION_RULES),
        ("first", "word_bpe_49k.json"),
    ],
)
def test_attribution_rules_match_brute_force(spark, rule, name):
    rng, rows = random.Random(2), []
    long_words = "internationalization responsibilities " * 3
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, generate_text(rng, 20_000), *[long_words] * 20]
    ):
        boundaries = sorted(
            rng.randint(0, len(text or "")) for _ in range(rng.randint(0, 30))
        )
        sections = [
            ("part", *span)
            for span in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))
    counts_df = token_counts.attribute_tokens(
        table(spark, rows, SECTIONED_SCHEMA),
        col("parts"),
        rule=rule,
        tokenizer=tokenizer_path(name),
    )
    tokenizer = load_reference_tokenizer(name)
    for row, (_, text, sections) in zip(
        collect_records(counts_df.orderBy("doc_id")), rows, strict=True
    ):
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        shares = reference_token_shares(offsets, sections, rule)
        assert [section["n_tokens"] for section in row["sections"]] == pytest.approx(
            shares
        )
        assert (
            row["n_tokens"]
            == len(offsets)
            == round(sum(shares)) + row["n_unattributed"]
        )


def test_sorts_and_clips_malformed_sections(spark):
    sections = [
        ("late", 5, 99),
        None,
        ("early", None, 7),
        ("inner", 1, 2),
        ("reversed", 13, 0),
    ]
    documents_df = table(
        spark, [(1, "one two three", sections), (None, "x", None)], SECTIONED_SCHEMA
    )
    with_sections, without_sections = collect_records(
        token_counts.attribute_tokens(documents_df, col("parts"))
    )
    assert [tuple(section.values())[:4] for section in with_sections["sections"]] == [
        ("early", 0, 7, 2),
        ("inner", 7, 7, 0),
        ("late", 7, 13, 1),
        ("reversed", 13, 13, 0),
    ]
    assert (without_sections["sections"], without_sections["n_unattributed"]) == ([], 1)


def test_counts_token_spanning_two_fields_once(spark):
    rows = [(1, "hel", "lo world"), (2, None, "")]
    fields_df = table(spark, rows, "doc_id long, a string, b string")
    joined_df = token_counts.join_fields(fields_df, ["a", "b"], separator="")
    totals_df = token_counts.section_totals(
        token_counts.attribute_tokens(joined_df, col("sections"))
    )
    assert sorted(map(tuple, totals_df.collect())) == [("a", 1, 1), ("b", 1, 1)]


def test_line_sections_cover_all_tokens_in_duplicate_rows(spark):
    documents_df = corpus(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2)
    sections = token_counts.split_line_sections(text_or_empty())
    rows = collect_records(token_counts.attribute_tokens(documents_df, sections))
    assert [row["n_unattributed"] for row in rows] == [0] * 2 * len(EDGE_CASE_TEXTS)
    expected = collect_records(token_counts.count_tokens(documents_df))
    assert [row["n_tokens"] for row in expected] == [row["n_tokens"] for row in rows]
