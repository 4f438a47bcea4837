"""Test fill-in-the-middle against a reference that splits text into lines, words or characters."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import assert_same_rows, collect_records
from tradeloom.llm.infilling import Sentinels, fill_in_middle, restore_text
from tradeloom.llm.kernels import fenwick

EDGE_CASE_CHARS = "a \r\né中\U0001f600"
UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}


def reference_split(text: str, unit: str, draws) -> tuple[int, str, str, str]:
    units = re.findall(UNIT_PATTERNS[unit], text)
    start, end = sorted(draw % (len(units) + 1) for draw in draws)
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def reference_fim_row(doc_id, text, unit: str, percent: int) -> tuple:
    digest = hashlib.sha256(
        f"3:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_draws, fim_draw, form_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    n_units, prefix, middle, suffix = reference_split(text or "", unit, split_draws)
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= percent:
        return doc_id, n_units, "plain", None, None, text or ""
    contexts = {"spm": f"<S>{suffix}<P>{prefix}", "psm": f"<P>{prefix}<S>{suffix}"}
    form = "spm" if form_draw % 100 < 50 else "psm"
    return (
        doc_id,
        n_units,
        form,
        len(prefix),
        len(middle),
        f"{contexts[form]}<M>{middle}",
    )


@pytest.mark.parametrize("n_rows", [1, 2, 3, 7, 8, 9, 100])
def test_fenwick_tree_matches_prefix_sums(n_rows):
    counts = np.random.default_rng(n_rows).integers(0, 3, (n_rows, 2))
    tree = fenwick.FenwickTree(counts)
    prefix_sums = np.vstack([[0, 0], counts.cumsum(axis=0)])
    assert np.array_equal(tree.before(np.arange(n_rows + 1)), prefix_sums)
    row_indices, offsets = tree.descend(1, np.arange(prefix_sums[-1, 1]))
    assert np.array_equal(row_indices, np.repeat(np.arange(n_rows), counts[:, 1]))
    assert np.array_equal(offsets, prefix_sums[row_indices])


@settings(max_examples=200, deadline=None, database=None)
@given(
    pieces=st.lists(
        st.tuples(st.text(EDGE_CASE_CHARS, max_size=9), st.integers(0, 99)), min_size=1
    ),
    unit=st.sampled_from(list(UNIT_PATTERNS)),
    seed=st.integers(0, 99),
)
def test_splits_match_reference_across_block_boundaries(pieces, unit, seed):
    texts = [piece * n_repeats for piece, n_repeats in pieces]
    draws = np.random.default_rng(seed).integers(0, 2**32, (len(texts), 2)).tolist()
    splits = pa.table(
        fenwick.cut_texts(unit, pa.array(texts), pa.array(draws))
    ).to_pylist()
    for row, text, row_draws in zip(splits, texts, draws, strict=True):
        n_units, prefix, middle, suffix = reference_split(text, unit, row_draws)
        assert tuple(row.values()) == (
            n_units,
            len(prefix),
            len(middle),
            prefix,
            middle,
            suffix,
        )


@pytest.mark.parametrize(
    ("unit", "percent"), [("line", 100), ("word", 60), ("character", 100)]
)
def test_edge_case_rows_match_brute_force_and_round_trip(spark, unit, percent):
    long_text = generate_text(random.Random(1), 300_000).replace("a ", "é\n")
    texts = [*EDGE_CASE_TEXTS, "a <M> b", "<\n<P\n>S>\n<", "\n", long_text]
    rows = [
        *enumerate(texts * 4),
        (None, "no\nid\n"),
        (5, texts[5]),
        (5, "another\ntext"),
    ]
    fim_df = fill_in_middle(corpus(spark, rows), unit=unit, percent=percent, seed=3)
    restored_df = fim_df.withColumn("restored", restore_text(col("text"), col("form")))
    expected = [(*reference_fim_row(*row, unit, percent), row[1] or "") for row in rows]
    assert_same_rows(collect_records(restored_df), expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected)


def test_custom_sentinels_and_passthrough_columns(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_middle|>", "<|fim_suffix|>")
    documents_df = corpus(spark, [(1, "a <P>\nb\nc", "en")]).withColumn(
        "form", lit("x")
    )
    fim_df = fill_in_middle(
        documents_df, sentinels=sentinels, spm_percent=0, keep=["lang", "form"]
    )
    (row,) = fim_df.withColumn(
        "was", restore_text(fim_df.text, fim_df.form, sentinels)
    ).collect()
    assert (row.lang, row.form, row.was) == ("en", "psm", "a <P>\nb\nc")
    assert row.text.startswith(sentinels.prefix)
    assert "Exchange" not in fim_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "marks", [("", "b", "c"), ("ab", "bc", "d"), ("|p|", "m", "s")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
