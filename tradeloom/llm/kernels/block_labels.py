"""Per-task training and batch inference for the block labeller."""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from random import Random

import numpy as np
import pyarrow as pa

from tradeloom.llm.kernels import lstm
from tradeloom.llm.kernels.block_vectors import (
    BOILERPLATE_MASK,
    ROLES,
    Leaf,
    extract_leaves,
    vectorize_leaves,
)
from tradeloom.llm.kernels.layouts import ARTICLE_MARKER, RandomLayout
from tradeloom.llm.kernels.texts import as_list_array

# Backpropagation is truncated to this many blocks; inference runs on whole pages.
MAX_SEQUENCE_BLOCKS = 80
BLOCKS_PER_SLICE = 8_192

Example = tuple[list[Leaf], list[float]]


def markup_labels(leaves: Sequence[Leaf]) -> list[float]:
    """Derive a weak label for each block from markup: 1 for article, 0 for not, NaN for unknown."""
    content_paths = [leaf.path for leaf in leaves if not leaf.path & BOILERPLATE_MASK]
    present_roles = (
        ROLES[role]
        for role in ("article", "main")
        if any(p & ROLES[role] for p in content_paths)
    )
    content_role = next(present_roles, 0)

    def label_leaf(leaf: Leaf) -> float:
        boilerplate_roles = leaf.path & BOILERPLATE_MASK
        if boilerplate_roles:
            return (
                math.nan
                if boilerplate_roles == ROLES["header"] and leaf.path & content_role
                else 0.0
            )
        if leaf.path & content_role:
            # Unlike an article, a page's main section often contains unmarked boilerplate.
            return (
                1.0
                if content_role == ROLES["article"] and leaf.link_share < 0.5
                else math.nan
            )
        return (
            0.0
            if content_role and leaf.tag != "h1" and not leaf.path & ROLES["main"]
            else math.nan
        )

    return list(map(label_leaf, leaves))


def _label_crawled_page(html: str, main_text: str | None) -> Example:
    leaves = extract_leaves(html)
    if main_text is None:
        return leaves, markup_labels(leaves)
    lines = set(main_text.split("\n"))
    return leaves, [float(leaf.text in lines) for leaf in leaves]


def _generate_synthetic_example(words: Sequence[str], rng: Random) -> Example:
    marked_leaves = extract_leaves(RandomLayout(words, rng).page())
    leaves = [
        leaf._replace(text=leaf.text.replace(ARTICLE_MARKER, ""))
        for leaf in marked_leaves
    ]
    return leaves, [float(ARTICLE_MARKER in leaf.text) for leaf in marked_leaves]


def _training_sequences(
    examples: Sequence[Example],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for leaves, labels in examples:
        for leaf_chunk, label_chunk in zip(
            batched(leaves, MAX_SEQUENCE_BLOCKS), batched(labels, MAX_SEQUENCE_BLOCKS)
        ):
            if not np.isnan(label_chunk).all():
                yield vectorize_leaves(leaf_chunk), np.array(label_chunk, np.float32)


def train_network(n_composed: int, steps: int, pages: pa.Table) -> pa.Table:
    """Train one network and return a row per weight array.

    ``pages`` must have the columns ``seed``, ``draw``, ``html`` and ``main_text``.
    """
    rows = pages.sort_by("draw").to_pylist()
    seed, examples = rows[0]["seed"], [
        _label_crawled_page(row["html"], row["main_text"]) for row in rows
    ]
    texts = (
        leaf.text.replace(ARTICLE_MARKER, "")
        for leaves, _ in examples
        for leaf in leaves
    )
    words = " ".join(texts).split() or ["word"]
    rng = Random(seed)
    examples += [_generate_synthetic_example(words, rng) for _ in range(n_composed)]
    network = lstm.train(
        list(_training_sequences(examples)), steps, np.random.default_rng(seed % 2**63)
    )
    return pa.Table.from_pylist(
        [
            {
                "seed": seed,
                "name": name,
                "shape": weights.shape,
                "weights": weights.ravel(),
            }
            for name, weights in network._asdict().items()
        ]
    )


def label_pages(
    networks: Sequence[lstm.Network], pages: pa.Array
) -> dict[str, pa.Array]:
    """Return each page's blocks with article probabilities from the ensemble's mean log odds."""
    leaves_by_page = [extract_leaves(html.as_py()) for html in pages]
    leaves = list(chain.from_iterable(leaves_by_page))
    lengths = np.array(list(map(len, leaves_by_page)))
    embeddings = np.zeros((len(networks), len(leaves), lstm.EMBEDDED), np.float32)
    for start in range(0, len(leaves), BLOCKS_PER_SLICE):
        vectors = vectorize_leaves(leaves[start : start + BLOCKS_PER_SLICE])
        embeddings[:, start : start + len(vectors)] = [
            network.embed(vectors) for network in networks
        ]
    logits = [
        lstm.log_odds(network, inputs, lengths)
        for network, inputs in zip(networks, embeddings)
    ]
    columns = {
        "text": pa.array([leaf.text for leaf in leaves], pa.string()),
        "tag": pa.array([leaf.tag for leaf in leaves], pa.string()),
        "probability": lstm.sigmoid(np.mean(logits, axis=0, dtype=float)).round(4),
    }
    return {
        "blocks": as_list_array(lengths, pa.record_batch(columns).to_struct_array())
    }
