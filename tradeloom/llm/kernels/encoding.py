"""Batch text encoding with the ``tokenizers`` library."""

import json
import re
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from tradeloom.llm.kernels.texts import (
    SPACE_BYTE,
    lengths_to_offsets,
    concat_ranges,
    utf8_buffers,
)

REMEMBERED_PIECES = 400_000
PIECES_PER_CALL = 10_000

# Returns one or more per-token arrays, flattened across texts, then the token count of each text.
Encode = Callable[[pa.Array], tuple[np.ndarray, ...]]


def _is_plain_byte_level_bpe(definition: dict[str, Any]) -> bool:
    """Check for a plain byte-level BPE, whose tokens never cross ``_piece_boundaries``."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (definition["normalizer"] or definition["post_processor"])
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which the byte-level pre-tokenizer always splits.

    Splits fall between an ASCII letter and an ASCII non-letter, and before a space that follows
    a non-whitespace character. Multi-byte whitespace has the lead byte C2 or E1 to E3.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    non_space = data > SPACE_BYTE
    non_space[1:] &= data[:-1] != 0xC2
    non_space[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80) | non_space[
        :-1
    ] & (data[1:] == SPACE_BYTE)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encoder for any tokenizer. It does not pad, truncate or insert special tokens.

    A special token that appears in a text is encoded as its id, unless ``special_as_text`` is set.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text

    def _each(self, texts: pa.Array, field: str) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        arrays = [
            np.array(getattr(encoding, field), np.int64) for encoding in encodings
        ]
        return np.concatenate([array.ravel() for array in arrays]), np.array(
            list(map(len, arrays))
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        return self._each(texts, "ids")

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's [start, end) code point offsets in its text, and the token counts."""
        offsets, counts = self._each(texts, "offsets")
        return offsets[0::2], offsets[1::2], counts


class PieceEncoder(Encoder):
    """Byte-level BPE encoder that matches ``Encoder`` but caches the ids of each distinct word."""

    def __init__(self, definition: str, special_as_text: bool = False):
        super().__init__(definition, special_as_text)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added_tokens = "|".join(re.escape(token.content) for token in added_tokens)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.pieces = pa.array([], pa.large_string())
        self.piece_ids = np.zeros(0, np.int32)
        self.piece_bounds = np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [pieces.to_numpy(zero_copy_only=False).tolist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        ends = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), utf8_buffers(pieces)[1][1:]
        )
        self.piece_bounds = np.concatenate(
            [self.piece_bounds, len(self.piece_ids) + ends]
        )
        self.piece_ids = np.concatenate([self.piece_ids, ids])

    def _places(self, pieces: pa.Array) -> np.ndarray:
        if len(self.pieces) > REMEMBERED_PIECES:
            # Frequent words tend to be cached first, so evict the newer entries.
            self.pieces = self.pieces[: REMEMBERED_PIECES // 2]
            self.piece_bounds = self.piece_bounds[: len(self.pieces) + 1]
            self.piece_ids = self.piece_ids[: self.piece_bounds[-1]]
        n_cached = len(self.pieces)
        encoded = pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        for start in range(n_cached, len(encoded.dictionary), PIECES_PER_CALL):
            self._learn(encoded.dictionary.slice(start, PIECES_PER_CALL))
        self.pieces = encoded.dictionary
        return encoded.indices.to_numpy()[n_cached:]

    def _ids_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_buffers(texts)
        boundaries = _piece_boundaries(data, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        cache_indices = self._places(
            pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        )
        # Release Arrow's hash table memory so it does not add to the NumPy allocations below.
        pa.default_memory_pool().release_unused()
        starts = self.piece_bounds[cache_indices]
        lengths = self.piece_bounds[cache_indices + 1] - starts
        counts = np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        )
        return self.piece_ids[concat_ranges(starts, lengths)], counts

    def _spans_by_piece(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, counts = self._ids_by_piece(texts)
        data, text_offsets = utf8_buffers(texts)
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        token_offsets = lengths_to_offsets(self.token_bytes[ids])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], counts)
        starts = char_offsets[token_offsets[:-1] + 1] - 1 - text_starts
        return starts, char_offsets[token_offsets[1:]] - text_starts, counts

    def _either(
        self, texts: pa.Array, encode_pieces: Encode, encode_whole: Encode
    ) -> tuple[np.ndarray, ...]:
        """Encode by piece, except for texts with an added token, which may cross a boundary."""
        has_added_token = pc.match_substring_regex(texts, self.added_tokens)
        if not (self.added_tokens and has_added_token.true_count):
            return encode_pieces(texts)
        *piece_arrays, counts = encode_pieces(pc.if_else(has_added_token, "", texts))
        *fallback_arrays, fallback_counts = encode_whole(texts.filter(has_added_token))
        fallback_rows = np.flatnonzero(has_added_token.to_numpy(zero_copy_only=False))
        positions = np.repeat(
            lengths_to_offsets(counts)[fallback_rows], fallback_counts
        )
        counts[fallback_rows] = fallback_counts
        return (
            *(
                np.insert(a, positions, b)
                for a, b in zip(piece_arrays, fallback_arrays, strict=True)
            ),
            counts,
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._either(texts, self._ids_by_piece, super().ids)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._either(texts, self._spans_by_piece, super().spans)


def get_cached_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the encoder for a tokenizer, cached on the worker's copy of the broadcast value."""
    state = tokenizer.value
    if "encoder" not in state:
        encoder_cls = (
            PieceEncoder
            if _is_plain_byte_level_bpe(json.loads(state["definition"]))
            else Encoder
        )
        state["encoder"] = encoder_cls(state["definition"], state["special_as_text"])
    return state["encoder"]


def count_tokens(tokenizer: Broadcast, texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the token count of each text."""
    return {"n_tokens": get_cached_encoder(tokenizer).ids(texts)[1]}
