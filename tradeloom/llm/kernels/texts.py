"""Helpers for processing batches of text as flat arrays of bytes, code points or words."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 256
SPACE_BYTE = ord(" ")

TextKernel = Callable[..., dict[str, pa.Array | np.ndarray]]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``max_bytes`` of ``text`` each, never splitting a text."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = max(
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
                start + 1,
            )
            yield batch.slice(start, end - start)
            start = end


def per_text(
    kernel: TextKernel,
    inputs: Sequence[str],
    max_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to each chunk, replacing the ``inputs`` columns with its output columns."""
    for chunk in iter_chunks(batches, max_bytes):
        passthrough = {
            name: chunk[name] for name in chunk.column_names if name not in inputs
        }
        yield pa.record_batch(passthrough | kernel(*chunk.select(inputs).columns))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def map_characters(
    texts: pa.Array, func: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map ``func`` over all characters, returning the flat results and each text's length.

    ``func`` is called only once per distinct character.
    """
    codes = np.frombuffer(
        utf8_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lookup = np.bincount(codes).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup[codes], pc.utf8_length(texts).to_numpy()


def folded_letter(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, otherwise ``SPACE_BYTE``."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE_BYTE
    )


class Items(NamedTuple):
    """Dictionary-encoded words or lines of a batch, each with a row and a vocabulary index."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def non_empty_items(lists: pa.ListArray) -> Items:
    """Flatten and dictionary-encode lists of strings, dropping empty strings.

    The encoding lets callers process each distinct string only once.
    """
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    rows = parent_indices(lists.value_lengths().to_numpy())
    return Items(rows[non_empty], codes[non_empty], encoded.dictionary)


def split_words(texts: pa.Array) -> Items:
    """Split texts into words on ASCII whitespace."""
    return non_empty_items(pc.ascii_split_whitespace(texts))
