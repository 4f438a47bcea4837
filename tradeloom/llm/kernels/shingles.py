"""Hashed word shingles, and the map and reduce steps that find those shared across documents."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tradeloom.llm.kernels.texts import (
    Items,
    as_list_array,
    lengths_to_offsets,
    iter_chunks,
    parent_indices,
    concat_ranges,
    split_words,
)

HOT_FREQUENCY = np.iinfo(np.int32).max


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def shingle_sets(
    words: Items, n_rows: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each row's distinct shingles, sorted by row and hash.

    A non-empty row with fewer than ``width`` words produces a single short shingle.
    """
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64).view(
        np.int64
    )
    n_words = np.bincount(words.rows, minlength=n_rows)
    offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(offsets[-1] + width, np.int64)
    padded[concat_ranges(offsets[:-1], n_words)] = hashes[words.codes]
    rolling_hashes = padded[:-width]
    for shift in range(1, width):
        rolling_hashes = mix64(rolling_hashes) + padded[shift : shift - width]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    rows = parent_indices(counts)
    shingles = rolling_hashes[concat_ranges(offsets[:-1], counts)]
    for start, end in pairwise(lengths_to_offsets(counts)):
        shingles[start:end].sort()
    distinct_idx, _ = runs(rows, shingles)
    return rows[distinct_idx], shingles[distinct_idx]


def _lowercase_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(texts)), len(texts), width)


def describe_sets(width: int, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    """Compute the size and fingerprint of each text's shingle set.

    The first row also carries the counts of shingles that occur in multiple texts of the batch.
    """
    rows, shingles = _lowercase_shingle_sets(texts, width)
    sizes = np.bincount(rows, minlength=len(texts))
    digests = [
        xxhash.xxh3_128_digest(shingles[a:b])
        for a, b in pairwise(lengths_to_offsets(sizes))
    ]
    shingles.sort()
    starts, counts = runs(shingles)
    repeated = pa.StructArray.from_arrays(
        [shingles[starts[counts > 1]], counts[counts > 1]], ["shingle", "seen"]
    )
    lengths = np.where(np.arange(len(texts)) == 0, len(repeated), 0)
    return {
        "n_shingles": sizes,
        "fingerprint": pa.array(digests, pa.binary()),
        "repeated": as_list_array(lengths, repeated),
    }


def _is_hot(shingles: np.ndarray, hot: np.ndarray) -> np.ndarray:
    if not len(hot):
        return np.zeros(len(shingles), bool)
    return hot.take(np.searchsorted(hot, shingles), mode="clip") == shingles


def deal_postings(
    width: int, n_buckets: int, hot: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition (shingle, doc_id) postings into one packed row per chunk and bucket.

    Hot shingles are salted by document ID to avoid skew.
    """
    for chunk in iter_chunks(batches):
        rows, shingles = _lowercase_shingle_sets(chunk["text"], width)
        doc_ids = chunk["doc_id"].to_numpy()
        salted_keys = shingles + mix64(doc_ids)[rows] * _is_hot(shingles, hot)
        buckets = (salted_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        starts, lengths = runs(buckets[order])
        offsets = pa.py_buffer((8 * lengths_to_offsets(lengths)).astype(np.int32))
        packed = [
            pa.Array.from_buffers(
                pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
            )
            for values in (shingles[order], doc_ids[rows[order]])
        ]
        columns = [buckets[order[starts]].astype(np.int32), *packed]
        yield pa.record_batch(columns, ["bucket", "shingles", "doc_ids"])


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.int64)


def shared_tokens(hot: np.ndarray, bucket: pa.Table) -> pa.Table:
    """Return each document's weighted tokens for the shared or hot shingles in one bucket.

    Shingles with identical posting lists are interchangeable, so they are merged into one token,
    keyed by a hash of the document IDs and weighted by the number of merged shingles. Hot
    shingles are never merged.
    """
    shingles = _unpack(bucket["shingles"])
    order = np.argsort(shingles)
    shingles = shingles[order]
    _, counts = runs(shingles)
    is_shared = np.repeat(counts > 1, counts) | _is_hot(shingles, hot)
    shingles = shingles[is_shared]
    doc_ids = _unpack(bucket["doc_ids"])[order[is_shared]]
    starts, counts = runs(shingles)
    is_hot = _is_hot(shingles[starts], hot)
    token_ids = np.where(
        is_hot, shingles[starts], np.add.reduceat(mix64(doc_ids), starts)
    )
    # All shingles of a token have the same posting list, so use the first one's.
    tokens, first_idx, weights = np.unique(
        token_ids, return_index=True, return_counts=True
    )
    frequencies = np.where(is_hot, HOT_FREQUENCY, counts)[first_idx]
    return pa.table(
        {
            "doc_id": doc_ids[concat_ranges(starts[first_idx], counts[first_idx])],
            "token": np.repeat(tokens, counts[first_idx]),
            "frequency": np.repeat(frequencies.astype(np.int32), counts[first_idx]),
            "weight": np.repeat(weights.astype(np.int32), counts[first_idx]),
        }
    )
