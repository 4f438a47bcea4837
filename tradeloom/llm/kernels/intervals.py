"""Interval join between the token spans and the sections of each text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tradeloom.llm.kernels.encoding import get_cached_encoder
from tradeloom.llm.kernels.texts import (
    as_list_array,
    lengths_to_offsets,
    iter_chunks,
    parent_indices,
    concat_ranges,
)

CHUNK_BYTES = 1 << 20
Spans = tuple[np.ndarray, np.ndarray]


def _allocate_shares(
    rule: str, token_idx: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """Return the weight of each (token, section) pair. Expects pairs sorted in that key order."""
    is_first = np.diff(token_idx, prepend=-1) != 0
    if rule == "first":
        return is_first
    if rule == "last":
        return np.roll(is_first, -1)
    if rule == "largest":
        return np.isin(
            np.arange(len(token_idx)), np.lexsort((-overlap, token_idx))[is_first]
        )
    group_idx = np.cumsum(is_first) - 1
    return overlap / np.bincount(group_idx, overlap)[group_idx]


def join_intervals(
    tokens: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and boundary-crossing token counts for each section.

    Both inputs are sorted, so binary search finds the range of tokens contained in each section.
    Only the few tokens that cross a boundary are materialized as (token, section) pairs.
    """
    (token_start, token_end), (start, end) = tokens, sections
    low = np.searchsorted(token_end, start, "right")
    high = np.where(
        end > start, np.maximum(np.searchsorted(token_start, end), low), low
    )
    inner_low = np.clip(np.searchsorted(token_start, start), low, high)
    inner_high = np.clip(np.searchsorted(token_end, end, "right"), inner_low, high)
    boundary_counts = np.column_stack([inner_low - low, high - inner_high])
    token_idx = concat_ranges(
        np.column_stack([low, inner_high]).ravel(), boundary_counts.ravel()
    )
    n_crossing = boundary_counts.sum(axis=1)
    section_idx = parent_indices(n_crossing)
    overlap = np.minimum(token_end[token_idx], end[section_idx]) - np.maximum(
        token_start[token_idx], start[section_idx]
    )
    crossing_shares = np.bincount(
        section_idx, _allocate_shares(rule, token_idx, overlap), len(start)
    )
    return (inner_high - inner_low + crossing_shares).astype(float), n_crossing


def attribute(
    tokenizer: Broadcast, rule: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text once and count its tokens per section."""
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        starts, ends, counts = get_cached_encoder(tokenizer).spans(chunk["text"])
        # Use chunk-level offsets so that a single join covers all texts in the chunk.
        text_starts = lengths_to_offsets(pc.utf8_length(chunk["text"]).to_numpy())[:-1]
        n_sections = chunk["sections"].value_lengths().to_numpy()
        token_base = np.repeat(text_starts, counts)
        section_base = np.repeat(text_starts, n_sections)
        sections = chunk["sections"].flatten()
        end = np.maximum.accumulate(sections.field("end").to_numpy() + section_base)
        start = np.maximum(
            sections.field("start").to_numpy() + section_base, np.append(0, end)[:-1]
        )
        tokens = (starts + token_base, ends + token_base)
        n_allocated, n_crossing = join_intervals(tokens, (start, end), rule)
        section_stats = pa.StructArray.from_arrays(
            [
                sections.field("name"),
                start - section_base,
                end - section_base,
                n_allocated,
                n_crossing,
            ],
            ["name", "start", "end", "n_tokens", "n_crossing"],
        )
        columns = [chunk["doc_id"], counts, as_list_array(n_sections, section_stats)]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "sections"])
