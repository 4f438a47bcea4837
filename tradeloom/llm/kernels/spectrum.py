"""The blended-spectrum presence kernel, computed as matrix products over batches of texts.

The kernel value for two texts is the number of distinct letter n-grams they share, up to a maximum
length, divided by the geometric mean of their distinct n-gram counts.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm.kernels.texts import (
    SPACE_BYTE,
    as_list_array,
    lengths_to_offsets,
    iter_chunks,
    folded_letter,
    map_characters,
    parent_indices,
)

GRAM_BITS = 20
# Keep batches small: the presence matrix has a column for every distinct n-gram in the batch.
CHUNK_BYTES = 96 << 10


class NgramTable(NamedTuple):
    """Lookup table with one row per known n-gram and a final zero row for unknown n-grams."""

    grams: np.ndarray
    values: np.ndarray

    def rows(self, grams: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.grams, grams)
        return self.values[
            np.where(self.grams.take(indices, mode="clip") == grams, indices, -1)
        ]


def ngram_presence(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's hashed n-grams and a presence matrix with one unit-norm row per text."""
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    letters, lengths = map_characters(padded, folded_letter)
    keep_mask = letters != SPACE_BYTE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    letters = letters[keep_mask]
    rows = parent_indices(lengths)[keep_mask]

    seen, coords = np.zeros(1 << GRAM_BITS, bool), []
    rolling_hashes = np.zeros(len(letters) + 1, np.uint32)
    for i in range(longest):
        rolling_hashes = (rolling_hashes[:-1] + letters[i:]) * np.uint32(0x9E3779B1)
        buckets = (rolling_hashes >> (32 - GRAM_BITS)).astype(np.intp)
        seen[buckets] = True
        # N-grams that cross a text boundary go to an extra row, which is dropped below.
        coords.append(
            (np.where(rows[i:] == rows[: len(buckets)], rows[i:], len(texts)), buckets)
        )
    grams = np.flatnonzero(seen)
    columns = np.empty(1 << GRAM_BITS, np.int32)
    columns[grams] = np.arange(len(grams))
    presence = np.zeros((len(texts) + 1) * len(grams), bool)
    for row_idx, buckets in coords:
        presence[row_idx * len(grams) + columns[buckets]] = True
    matrix = presence.reshape(-1, len(grams))[:-1].astype(np.float32)
    matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
    return grams, matrix


def list_grams(longest: int, texts: pa.Array) -> dict[str, pa.Array]:
    """Return the distinct hashed n-grams of each text."""
    grams, matrix = ngram_presence(texts, longest)
    return {
        "grams": as_list_array(
            np.count_nonzero(matrix, axis=1), grams[np.nonzero(matrix)[1]]
        )
    }


def kernel_moments(
    longest: int,
    landmarks: NgramTable,
    scales: np.ndarray,
    n_classes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of ``K'[K Y]`` as sparse (cell, value) rows.

    ``K`` holds the kernel values between texts and landmarks, and ``Y`` the one-hot class labels.
    """
    moments = np.zeros((len(scales), len(scales) + n_classes))
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        grams, matrix = ngram_presence(chunk["text"], longest)
        kernels = (
            matrix @ np.unpackbits(landmarks.rows(grams), 1, len(scales))
        ) * scales
        one_hot_labels = chunk["label"].to_numpy()[:, None] == np.arange(n_classes)
        moments += kernels.T @ np.hstack([kernels, one_hot_labels])
    nonzero_idx = np.flatnonzero(moments)
    yield pa.record_batch({"cell": nonzero_idx, "value": moments.ravel()[nonzero_idx]})


def classify(
    longest: int, weights: NgramTable, texts: pa.Array
) -> dict[str, np.ndarray]:
    """Return each text's predicted class and its score as a fraction of all positive scores."""
    grams, matrix = ngram_presence(texts, longest)
    scores = matrix @ weights.rows(grams)
    clipped = np.maximum(scores, 1e-9)
    return {
        "label": scores.argmax(axis=1),
        "score": clipped.max(axis=1) / clipped.sum(axis=1),
    }
