"""Inference for a linear-chain conditional random field (CRF) that tags tokens as clean or toxic.

A tag sequence's score is the sum of its toxic tokens' emissions, plus a coupling weight for each
pair of adjacent toxic tokens. With two tags, any transition matrix reduces to this form.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm.kernels.texts import (
    SPACE_BYTE,
    Items,
    as_list_array,
    lengths_to_offsets,
    folded_letter,
    map_characters,
    split_words,
)

STEM_LENGTHS = (4, 5, 6, 7)
# Suffix lengths to strip. Unlike a fixed-length stem, the result does not match longer compounds.
SUFFIX_LENGTHS = (1, 2, 3)
# Each template is (relative token offset, slice start, slice stop).
FEATURE_TEMPLATES = (
    (0, 0, None),
    *((0, 0, length) for length in STEM_LENGTHS),
    *((0, 0, -length) for length in SUFFIX_LENGTHS),
    (0, -4, None),
    (-1, 0, None),
    (1, 0, None),
)
CONTEXT_OFFSETS = (-1, 0, 1)
MAX_LOG_ODDS = 30
CHUNK_BYTES = 1 << 20


class Tagger(NamedTuple):
    """CRF parameters, including each template's known feature strings and their weights."""

    bias: float
    coupling: float
    strings: list[pa.Array]
    weights: list[np.ndarray]


def extract_template_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each template's feature string for every token in the vocabulary."""
    return [
        pc.utf8_slice_codeunits(vocabulary, start, stop)
        for _, start, stop in FEATURE_TEMPLATES
    ]


def _scan_recurrence(b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Compute all values of the recurrence ``x = (b + d * x) / (1 + c * x)`` from ``x = 0``.

    Two steps compose into one of the same form, so a recursive prefix scan replaces the loop.
    """
    if len(b) <= 1:
        return b
    (b1, b2), (c1, c2), (d1, d2) = (
        (coeffs[:-1:2], coeffs[1::2]) for coeffs in (b, c, d)
    )
    scale = 1 / (1 + b1 * c2)
    composed = (b2 + b1 * d2, c1 + d1 * c2, c1 * b2 + d1 * d2)
    values = np.zeros(len(b) + 1)
    values[2::2] = _scan_recurrence(*(scale * coeffs for coeffs in composed))
    prev_values = values[:-1:2]
    values[1::2] = (b[::2] + d[::2] * prev_values) / (1 + c[::2] * prev_values)
    return values[1:]


class Chains:
    """A batch of token sequences, concatenated so they can be processed in a single pass."""

    def __init__(self, tokens: Items):
        self.continues = np.diff(tokens.rows, prepend=-1) == 0
        self.n_words = len(tokens.vocabulary)
        # ``n_words`` is the padding code for positions before and after a sequence.
        self.codes = {
            -1: np.where(self.continues, np.roll(tokens.codes, 1), self.n_words).astype(
                np.intp
            ),
            0: tokens.codes.astype(np.intp),
            1: np.roll(np.where(self.continues, tokens.codes, self.n_words), -1).astype(
                np.intp
            ),
        }

    def emissions(self, bias: float, word_weights: list[np.ndarray]) -> np.ndarray:
        """Compute each token's emission log odds from per-template vocabulary weights."""
        totals = {offset: np.zeros(self.n_words + 1) for offset in CONTEXT_OFFSETS}
        for (offset, _, _), weights in zip(
            FEATURE_TEMPLATES, word_weights, strict=True
        ):
            totals[offset][:-1] += weights
        log_odds = bias + sum(
            totals[offset][self.codes[offset]] for offset in CONTEXT_OFFSETS
        )
        return np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)

    def forward_backward(
        self, emissions: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's P(toxic), P(toxic and previous toxic) and ``log Z`` contribution."""
        odds = np.exp(emissions)
        ones = np.ones(len(emissions))
        coupling_factor = np.exp(np.clip(coupling, -MAX_LOG_ODDS, MAX_LOG_ODDS))
        transitions = np.where(self.continues, coupling_factor, 1.0)
        forward = _scan_recurrence(odds, ones, odds * transitions)
        backward = _scan_recurrence(
            odds[::-1], ones, (odds * np.roll(transitions, -1))[::-1]
        )[::-1]
        prev_forward = np.roll(forward, 1)
        marginal_odds = forward * backward / odds
        pair_scores = prev_forward * transitions * backward
        pair_marginals = (
            self.continues * pair_scores / (1 + prev_forward + backward + pair_scores)
        )
        return marginal_odds / (1 + marginal_odds), pair_marginals, np.log1p(forward)


def _tokenize_with_offsets(texts: pa.Array) -> tuple[Items, np.ndarray, np.ndarray]:
    """Split texts into lower-cased runs of letters, with code-point offsets within each text."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")
    letters, lengths = map_characters(padded, folded_letter)
    starts, ends = (
        np.flatnonzero(np.diff(letters != SPACE_BYTE, prepend=False)).reshape(-1, 2).T
    )
    text_offsets = lengths_to_offsets(lengths)
    rows = np.searchsorted(text_offsets, starts, "right") - 1
    words = split_words(pa.array([letters.astype("<u4").tobytes().decode("utf-32-le")]))
    return (
        words._replace(rows=rows),
        starts - text_offsets[rows],
        ends - text_offsets[rows],
    )


def tag_texts(tagger: Tagger, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's token count, peak marginal, sum of squared marginals and toxic spans.

    A span is a run of consecutive tokens with P(toxic) of at least 0.5.
    """
    tokens, starts, ends = _tokenize_with_offsets(texts)
    template_features = extract_template_features(tokens.vocabulary)
    word_weights = [
        np.append(weights, 0)[
            pc.index_in(features, known_features).fill_null(-1).to_numpy()
        ]
        for features, known_features, weights in zip(
            template_features, tagger.strings, tagger.weights, strict=True
        )
    ]
    chains = Chains(tokens)
    emissions = chains.emissions(tagger.bias, word_weights)
    marginals, _, _ = chains.forward_backward(emissions, tagger.coupling)

    is_toxic = marginals >= 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & chains.continues
    first_tokens = np.flatnonzero(is_toxic & ~continues_span)
    last_tokens = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    spans = pa.StructArray.from_arrays(
        [
            starts[first_tokens],
            ends[last_tokens],
            np.maximum.reduceat(marginals, first_tokens).round(6),
        ],
        ["start", "end", "probability"],
    )
    max_marginals = np.zeros(len(texts))
    np.maximum.at(max_marginals, tokens.rows, marginals)
    return {
        "n_tokens": np.bincount(tokens.rows, minlength=len(texts)),
        "peak": max_marginals.round(9),
        "mass": np.bincount(tokens.rows, marginals**2, len(texts))
        .astype(float)
        .round(9),
        "spans": as_list_array(
            np.bincount(tokens.rows[first_tokens], minlength=len(texts)), spans
        ),
    }
