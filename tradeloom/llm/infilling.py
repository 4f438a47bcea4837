"""The fill-in-the-middle transformation (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix at unit boundaries, and the middle is moved to the
end so that a left-to-right model learns infilling. Split points are found during the scan with a
Fenwick tree over fixed-size blocks (see ``kernels.fenwick``), which avoids both materialising a
list of units and shuffling the text.

All random choices derive from a hash of the seed and ``doc_id``, so task retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    split_part,
    struct,
    when,
)

from tradeloom.llm.batching import map_texts
from tradeloom.llm.kernels import fenwick
from tradeloom.llm.text import doc_id_hashes, text_or_empty

PLAIN = "plain"
PARTS = ("prefix", "middle", "suffix")
# The order of the text parts in each format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens marking the start of each part. They must not overlap, or text cannot be restored."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_nested_token = any(a in b for a, b in permutations(tokens, 2))
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        has_partial_overlap = any(token.startswith(tuple(suffixes)) for token in tokens)
        if has_nested_token or has_partial_overlap:
            raise ValueError(f"the sentinels {tokens} are empty or overlap")


def fill_in_middle(
    documents: DataFrame,
    *,
    unit: str = "line",
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = 0,
    sentinels: Sentinels = Sentinels(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply the fill-in-the-middle transformation to ``percent`` percent of the documents.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text`` for
    each row, plus any columns in ``keep`` whose names do not collide with these.

    A unit is a ``line`` with its line feed, a ``word`` with its trailing whitespace, or a
    ``character``. Of the transformed documents, ``spm_percent`` use the suffix-first format.

    Text that is null, empty or contains a sentinel stays ``plain`` and has null lengths; null text
    becomes empty. Split points can fall anywhere, even in long texts, and equal split points give
    an empty middle. Rows with the same id share their random choices, and a null id hashes like an
    empty one. Duplicate rows are preserved, and empty input returns no rows.
    """
    if unit not in fenwick.UNIT_STARTS:
        raise ValueError(
            f"the unit must be one of {', '.join(fenwick.UNIT_STARTS)}, not {unit!r}"
        )
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError(
            f"percentages run from 0 to 100, unlike {percent} or {spm_percent}"
        )
    text, (split_hash_a, split_hash_b, sample_hash, format_hash) = (
        text_or_empty(),
        doc_id_hashes(seed, 4),
    )
    is_ineligible = reduce(or_, map(text.contains, astuple(sentinels)), text == "")
    fim_format = when(is_ineligible | (sample_hash % 100 >= percent), PLAIN).when(
        format_hash % 100 < spm_percent, "spm"
    )
    prepared_docs = documents.select(
        struct(*dict.fromkeys(["doc_id", *keep])).alias("kept"),
        fim_format.otherwise("psm").alias("form"),
        array(split_hash_a, split_hash_b).alias("draws"),
        "text",
    )
    split_docs = map_texts(
        prepared_docs,
        partial(fenwick.cut_texts, unit),
        "n_units long, prefix_chars long, middle_chars long, "
        "prefix string, middle string, suffix string",
        beside=["draws"],
    )

    def apply_format(name: str) -> Column:
        parts = (
            concat(lit(getattr(sentinels, part)), part) for part in FIM_FORMATS[name]
        )
        return when(col("form") == name, concat(*parts))

    output_cols = {
        "n_units": col("n_units"),
        "form": col("form"),
        "prefix_chars": when(col("form") != PLAIN, col("prefix_chars")),
        "middle_chars": when(col("form") != PLAIN, col("middle_chars")),
        "text": coalesce(*map(apply_format, FIM_FORMATS), concat(*PARTS)),
    }
    passthrough_cols = (
        name
        for name in split_docs.schema["kept"].dataType.names
        if name not in output_cols
    )
    return split_docs.select(
        *(col("kept")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in output_cols.items()),
    )


def restore_text(
    text: Column, fim_format: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Restore the original text from ``fill_in_middle`` output in the given format."""

    def invert_format(name: str) -> Column:
        first, second, third = FIM_FORMATS[name]

        def split_on_sentinel(
            column: Column, sentinel_name: str, position: int
        ) -> Column:
            return split_part(
                column, lit(getattr(sentinels, sentinel_name)), lit(position)
            )

        parts = {
            first: split_on_sentinel(split_on_sentinel(text, second, 1), first, 2),
            second: split_on_sentinel(split_on_sentinel(text, second, 2), third, 1),
            third: split_on_sentinel(text, third, 2),
        }
        return when(fim_format == name, concat(*(parts[part] for part in PARTS)))

    return coalesce(*map(invert_format, FIM_FORMATS), text)
