"""Text splitting at line, word or character boundaries, using a Fenwick tree over byte blocks."""

import numpy as np
import pyarrow as pa

from tradeloom.llm.kernels.texts import SPACE_BYTE, utf8_buffers

BLOCK_BYTES = 128
# Column indices for the counts of units and code points that start in each block.
UNITS, POINTS = 0, 1


class FenwickTree:
    """Prefix sums over rows of counts (Fenwick, 1994), with vectorized queries."""

    def __init__(self, counts: np.ndarray):
        self.nodes = np.vstack([np.zeros(counts.shape[1], np.int64), counts])
        for level in range(len(counts).bit_length()):
            parents = self.nodes[2 << level :: 2 << level]
            parents += self.nodes[1 << level :: 2 << level][: len(parents)]

    def before(self, rows: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums at each index in ``rows``."""
        totals = self.nodes[rows]
        while (rows := rows & (rows - 1)).any():
            totals += self.nodes[rows]
        return totals

    def descend(self, column: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and exclusive prefix sums for each zero-based item rank in ``column``."""
        rows = np.zeros(len(ranks), np.int64)
        totals = self.nodes[rows]
        for level in reversed(range(len(self.nodes).bit_length())):
            next_rows = rows + (1 << level)
            next_totals = totals + self.nodes.take(next_rows, axis=0, mode="clip")
            can_advance = (next_rows < len(self.nodes)) & (
                next_totals[:, column] <= ranks
            )
            rows[can_advance], totals[can_advance] = (
                next_rows[can_advance],
                next_totals[can_advance],
            )
        return rows, totals


def _character_starts(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _line_starts(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_space = (data == SPACE_BYTE) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.roll(is_space, 1) & ~is_space


UNIT_STARTS = {
    "line": _line_starts,
    "word": _word_starts,
    "character": _character_starts,
}


class BlockIndex:
    """Block index over concatenated texts. Each text offset, including the last, starts a unit."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray, unit: str):
        is_start = np.zeros((2, (len(data) // BLOCK_BYTES + 1) * BLOCK_BYTES), bool)
        is_start[:, : len(data)] = UNIT_STARTS[unit](data), _character_starts(data)
        is_start[UNITS, text_offsets] = True
        self.marks = is_start.reshape(2, -1, BLOCK_BYTES)
        self.tree = FenwickTree(self.marks.sum(axis=2).T)

    def _in_block(self, blocks: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return (
            (self.marks[:, blocks] & (np.arange(BLOCK_BYTES) < n_bytes[:, None]))
            .sum(axis=2)
            .T
        )

    def counts_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte offset."""
        blocks, n_bytes = np.divmod(offsets, BLOCK_BYTES)
        return self.tree.before(blocks) + self._in_block(blocks, n_bytes)

    def locate(self, unit_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of the given units, in bytes and in code points."""
        blocks, prefix_sums = self.tree.descend(UNITS, unit_indices)
        cumulative_units = prefix_sums[:, [UNITS]] + self.marks[UNITS, blocks].cumsum(
            axis=1
        )
        n_bytes = (cumulative_units <= unit_indices[:, None]).sum(axis=1)
        return (
            blocks * BLOCK_BYTES + n_bytes,
            (prefix_sums + self._in_block(blocks, n_bytes))[:, POINTS],
        )


def cut_texts(
    unit: str, texts: pa.Array, draws: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    """Split each text into prefix, middle and suffix at two ``draws`` modulo ``n_units + 1``."""
    data, text_offsets = utf8_buffers(texts)
    index = BlockIndex(data, text_offsets, unit)
    base_counts = index.counts_before(text_offsets)
    n_units = np.diff(base_counts[:, UNITS])
    splits = np.sort(
        draws.flatten().to_numpy().reshape(-1, 2).T % (n_units + 1), axis=0
    )
    (start_byte, start_char), (end_byte, end_char) = map(
        index.locate, splits + base_counts[:-1, UNITS]
    )

    offsets = np.append(
        np.column_stack([text_offsets[:-1], start_byte, end_byte]), text_offsets[-1]
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    prefix, middle, suffix = (
        parts.take(np.arange(i, len(parts), 3)).cast(pa.string()) for i in range(3)
    )
    return {
        "n_units": n_units,
        "prefix_chars": start_char - base_counts[:-1, POINTS],
        "middle_chars": end_char - start_char,
        "prefix": prefix,
        "middle": middle,
        "suffix": suffix,
    }
