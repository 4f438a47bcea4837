"""Language-agnostic text style features, each ranging from 0 to 1."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm.kernels.shingles import shingle_sets
from tradeloom.llm.kernels.texts import (
    Items,
    as_list_array,
    map_characters,
    non_empty_items,
    parent_indices,
    split_words,
)

STYLE_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "word_length",
    "short_words",
    "long_words",
    "letterless_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "line_breaks",
    "brevity",
)
LOWER, CAPITAL, DIGIT, PUNCTUATION, SYMBOL = KINDS = range(5)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return CAPITAL if character.isupper() else LOWER
    if character.isdigit():
        return DIGIT
    return PUNCTUATION if character in ".,;:?'\"()-" else SYMBOL


def _repetition_ratio(items: Items, n_rows: int, width: int) -> np.ndarray:
    n_windows = np.maximum(np.bincount(items.rows, minlength=n_rows) - width + 1, 1)
    n_distinct = np.bincount(shingle_sets(items, n_rows, width)[0], minlength=n_rows)
    return 1 - np.maximum(n_distinct, 1) / n_windows


def measure_style(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    """Compute the word count and ``STYLE_FEATURES`` vector of each text."""
    words, n_rows = split_words(texts), len(texts)
    lines = non_empty_items(pc.split_pattern(texts, "\n"))
    char_classes, lengths = map_characters(words.vocabulary, _classify_character)
    bins = parent_indices(lengths) * len(KINDS) + char_classes
    char_counts = (
        np.bincount(bins, minlength=len(lengths) * len(KINDS)).reshape(-1, len(KINDS)).T
    )
    n_words = np.bincount(words.rows, minlength=n_rows)
    divisor = np.maximum(n_words, 1)

    def average_over_words(vocab_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, vocab_values[words.codes], n_rows) / divisor

    mean_word_length = np.maximum(average_over_words(lengths), 1)
    is_adjacent_repeat = (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    values = {
        "capitals": average_over_words(char_counts[CAPITAL]) / mean_word_length,
        "digits": average_over_words(char_counts[DIGIT]) / mean_word_length,
        "punctuation": average_over_words(char_counts[PUNCTUATION]) / mean_word_length,
        "symbols": average_over_words(char_counts[SYMBOL]) / mean_word_length,
        "word_length": mean_word_length / (mean_word_length + 20),
        "short_words": average_over_words(lengths <= 3),
        "long_words": average_over_words(lengths >= 15),
        "letterless_words": average_over_words(
            char_counts[LOWER] + char_counts[CAPITAL] == 0
        ),
        "stuttered_words": np.bincount(words.rows[1:], is_adjacent_repeat, n_rows)
        / divisor,
        "repeated_words": _repetition_ratio(words, n_rows, 1),
        "repeated_trigrams": _repetition_ratio(words, n_rows, 3),
        "repeated_lines": _repetition_ratio(lines, n_rows, 1),
        "line_breaks": np.minimum(
            np.bincount(lines.rows, minlength=n_rows) / divisor, 1
        ),
        "brevity": divisor**-0.5,
    }
    matrix = np.column_stack([values[name] for name in STYLE_FEATURES]).astype(
        np.float32
    )
    features = as_list_array(np.full(n_rows, len(STYLE_FEATURES)), matrix.ravel())
    return {"n_words": n_words, "features": features}
