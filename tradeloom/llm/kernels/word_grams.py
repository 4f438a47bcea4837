"""Feature hashing of word n-grams, without decoding the UTF-8 text or building n-gram strings."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, repeat
from operator import mod
from zlib import crc32

import numpy as np
import pyarrow as pa

from tradeloom.llm.kernels.texts import SPACE_BYTE, iter_chunks

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
NORMALIZATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else SPACE_BYTE for b in range(256)
).lower()


def _tokenize(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        text.translate(NORMALIZATION_TABLE).split()
        for text in texts.cast(pa.large_binary()).to_pylist()
    )


def ngram_buckets(words: list[bytes], longest: int, n_buckets: int) -> Iterator[int]:
    """Return the hash bucket of every n-gram of up to ``longest`` words.

    Each CRC32 is seeded with the checksum of the n-gram's prefix, which is equivalent to hashing
    the space-joined words.
    """
    checksums = [list(map(crc32, words))]
    for prefix_length in range(1, longest):
        prefix_checksums = map(crc32, repeat(b" "), checksums[-1])
        checksums.append(
            list(map(crc32, islice(words, prefix_length, None), prefix_checksums))
        )
    return map(mod, chain.from_iterable(checksums), repeat(n_buckets))


def count_buckets(
    longest: int, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per bucket, yielding at most ``n_buckets`` rows in total."""
    counts = Counter()
    for chunk in iter_chunks(batches):
        for words in _tokenize(chunk["text"]):
            counts.update(ngram_buckets(words, longest, n_buckets))
    columns = [np.fromiter(values, np.int64) for values in (counts, counts.values())]
    yield pa.record_batch(columns, ["bucket", "n_features"])


def weigh_texts(
    longest: int, gains: Sequence[int], texts: pa.Array
) -> dict[str, np.ndarray]:
    """Compute each text's word count, n-gram count and mean n-gram bucket gain (rounded down)."""
    stats = np.zeros((3, len(texts)), np.int64)
    for row, words in enumerate(_tokenize(texts)):
        ngram_gains = list(
            map(gains.__getitem__, ngram_buckets(words, longest, len(gains)))
        )
        stats[:, row] = (
            len(words),
            len(ngram_gains),
            sum(ngram_gains) // max(len(ngram_gains), 1),
        )
    return dict(zip(("n_words", "n_features", "weight"), stats, strict=True))
