"""Dual-tree traversal of signature trees whose roots Spark has paired as candidates."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tradeloom.llm.kernels.texts import parent_indices

FANOUT = 16
LINKS_PER_BATCH = 100_000


class Level(NamedTuple):
    """The nodes at one tree level. Each group of ``FANOUT`` consecutive nodes shares a parent."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def children_of(self, parent: int) -> "Level":
        return Level(
            *(array[parent * FANOUT : (parent + 1) * FANOUT] for array in self)
        )

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.smallest), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


def _overlap_bounds(left: Level, right: Level, weights: np.ndarray) -> np.ndarray:
    """Return an upper bound on set overlap for each node pair. The bound is exact for leaves."""
    left_union, right_union = (
        np.bitwise_or.reduce(side.bitmaps) for side in (left, right)
    )
    common = np.flatnonzero(left_union & right_union)
    bits_a, bits_b = (
        np.unpackbits(side.bitmaps[:, common], axis=1) for side in (left, right)
    )
    overlap = ((bits_a * weights[common].ravel()) @ bits_b.T).astype(np.int64)
    return np.minimum(overlap, np.minimum.outer(left.largest, right.largest))


def traverse(
    left: Level, right: Level, weights: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield (left leaf, right leaf, overlap) rows for pairs that meet the Jaccard threshold.

    ``weights`` holds the eight bit weights of each bitmap byte. A self-join (``left is right``)
    yields each pair once.
    """
    self_join = left is right
    levels = [(left, right)]
    while max(len(side.smallest) for side in levels[-1]) > FANOUT:
        levels.append(tuple(side.parents() for side in levels[-1]))
    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        height, a, b = stack.pop()
        nodes_a = levels[height][0].children_of(a)
        nodes_b = levels[height][1].children_of(b)
        overlap = _overlap_bounds(nodes_a, nodes_b, weights)
        min_size_sums = np.maximum(nodes_a.smallest[:, None], overlap) + np.maximum(
            nodes_b.smallest, overlap
        )
        matches = threshold.denominator * overlap >= threshold.numerator * (
            min_size_sums - overlap
        )
        i, j = np.nonzero(
            np.triu(matches, int(height == 0)) if self_join and a == b else matches
        )
        pairs = np.column_stack([a * FANOUT + i, b * FANOUT + j, overlap[i, j]])
        if height:
            stack += [(height - 1, x, y) for x, y, _ in pairs.tolist()]
        else:
            yield pairs


def _links(leaves: pa.StructArray, threshold: Fraction) -> np.ndarray:
    """Return the indices and overlap of similar leaf pairs, within one tree or across two."""
    sizes = leaves.field("size").to_numpy()
    trees = leaves.field("tree").to_numpy()
    entries = leaves.field("tokens").flatten()
    tokens, bit_idx = np.unique(entries.field("token").to_numpy(), return_inverse=True)
    weights = np.zeros((len(tokens) // 8 + 1, 8))
    weights.flat[bit_idx] = entries.field("weight").to_numpy()
    bitmaps = np.zeros((len(leaves), len(weights)), np.uint8)
    rows = parent_indices(leaves.field("tokens").value_lengths().to_numpy())
    np.add.at(bitmaps, (rows, bit_idx // 8), (0x80 >> bit_idx % 8).astype(np.uint8))

    by_size = np.argsort(sizes)
    sides = [
        by_size[trees[by_size] == tree] for tree in sorted({trees.min(), trees.max()})
    ]
    leaf_levels = [Level(bitmaps[side], sizes[side], sizes[side]) for side in sides]
    matches = traverse(leaf_levels[0], leaf_levels[-1], weights, threshold)
    left_idx, right_idx, overlap = np.concatenate(
        [np.zeros((0, 3), np.int64), *matches]
    ).T
    return np.stack([sides[0][left_idx], sides[-1][right_idx], overlap])


def _reduce_to_star_edges(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, preserving connected components."""
    roots = np.arange(n_nodes)
    while ((a := roots[src]) != (b := roots[dst])).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(n_nodes))
    return non_roots, roots[non_roots]


def link_meetings(
    threshold: Fraction, spanning: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the similar document pairs of each tree pair, with intersection and union sizes.

    If ``spanning`` is set, yield only enough edges to preserve the connected components.
    """
    column_names = ["left_id", "right_id"] + (
        [] if spanning else ["n_shared", "n_union"]
    )
    buffer, n_buffered = [], 0
    for tree_pair in (row for batch in batches for row in batch["leaves"]):
        leaves = tree_pair.values
        ids = leaves.field("doc_id").to_numpy()
        sizes = leaves.field("size").to_numpy()
        left_idx, right_idx, overlap = _links(leaves, threshold)
        metrics = (
            [] if spanning else [overlap, sizes[left_idx] + sizes[right_idx] - overlap]
        )
        if spanning:
            left_idx, right_idx = _reduce_to_star_edges(
                len(leaves), left_idx, right_idx
            )
        buffer.append(
            np.vstack([np.sort([ids[left_idx], ids[right_idx]], axis=0), *metrics])
        )
        n_buffered += len(left_idx) + 1
        if n_buffered >= LINKS_PER_BATCH:
            yield pa.record_batch(list(np.hstack(buffer)), column_names)
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), column_names)
