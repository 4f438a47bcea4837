"""Token counts per document, and their attribution to fields or sections.

Tokenizing each section separately gives wrong counts, because tokens can span section boundaries.
Instead, each text is encoded once and the token character spans are joined to the section
intervals. Both are in the same row, so the join needs no shuffle.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    substring_index,
    transform,
)

from tradeloom.llm.batching import map_batches, map_texts, broadcast_tokenizer
from tradeloom.llm.kernels import encoding, intervals
from tradeloom.llm.text import let, text_or_empty

# How to attribute a token that overlaps several sections: to the first, to the last, to the one
# with the largest character overlap (the first on a tie), or to each in proportion to its overlap.
ATTRIBUTION_RULES = ("first", "last", "largest", "proportional")


def count_tokens(
    df: DataFrame, *, tokenizer: str | None = None, special_as_text: bool = False
) -> DataFrame:
    """Replace the ``text`` column with ``n_tokens``. Null text has no tokens."""
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer, special_as_text)
    return map_texts(
        df.drop("n_tokens"),
        partial(encoding.count_tokens, tokenizer_bc),
        "n_tokens long",
    )


def _section(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def split_line_sections(text: Column) -> Column:
    """Split a text into ``opening`` (first line), ``body`` and ``closing`` (last line) sections.

    Each line includes its trailing newline. A single-line text falls entirely in ``opening``.
    """
    length = F.length(text)
    body_start = least(F.length(substring_index(text, "\n", 1)) + 1, length)
    closing_start = greatest(
        length - F.length(substring_index(text, "\n", -1)), body_start
    )
    return array(
        _section("opening", lit(0), body_start),
        _section("body", body_start, closing_start),
        _section("closing", closing_start, length),
    )


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, the fields concatenated as ``text``, and their offsets as ``sections``.

    Null fields are treated as empty strings.
    """
    sections, start = [], lit(0)
    for name in fields:
        end = start + F.length(text_or_empty(name))
        sections.append(_section(name, start, end))
        start = end + len(separator)
    text = concat_ws(separator, *map(text_or_empty, fields))
    return records.select(
        "doc_id", text.alias("text"), array(*sections).alias("sections")
    )


def _clip_sections(sections: Column, length: Column) -> Column:
    def clip_section(section: Column) -> Column:
        start = least(greatest(section["start"], lit(0)), length)
        end = greatest(least(section["end"], length), start)
        return struct(
            start.alias("start"), end.alias("end"), section["name"].alias("name")
        )

    array_type = "array<struct<start: long, end: long, name: string>>"
    sorted_sections = sort_array(transform(array_compact(sections), clip_section))
    return coalesce(sorted_sections.cast(array_type), array().cast(array_type))


def attribute_tokens(
    documents: DataFrame,
    sections: Column,
    *,
    rule: str = "largest",
    tokenizer: str | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Attribute each document's tokens to its sections.

    Returns ``doc_id``, ``n_tokens``, ``sections`` and ``n_unattributed`` for each input row.

    ``sections`` is an array of ``name``, ``start`` and ``end``, with half-open code point offsets.
    Sections are returned in text order, each with ``n_tokens`` attributed by ``rule`` (see
    ``ATTRIBUTION_RULES``) and ``n_crossing``, the number of tokens that cross one of its
    boundaries. Tokens that overlap no section are unattributed, so counts always sum to the total.

    Sections are clipped to the text, null bounds default to the start or end of the text, and
    overlapping characters go to the section that starts first. Null and empty texts have no tokens,
    long texts are not truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    input_df = documents.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        let(
            F.length(text_or_empty()), lambda length: _clip_sections(sections, length)
        ).alias("sections"),
    )
    tokenizer_bc = broadcast_tokenizer(
        documents.sparkSession, tokenizer, special_as_text
    )
    counts_df = map_batches(
        input_df,
        partial(intervals.attribute, tokenizer_bc, rule),
        "doc_id long, n_tokens long, sections array<struct<"
        "name: string, start: long, end: long, n_tokens: double, n_crossing: long>>",
    )
    n_attributed = aggregate("sections.n_tokens", lit(0.0), lambda acc, x: acc + x)
    n_unattributed = col("n_tokens") - F.round(n_attributed).cast("long")
    return counts_df.withColumn("n_unattributed", n_unattributed)


def section_totals(attributed_df: DataFrame) -> DataFrame:
    """Sum the token counts across the corpus by section name."""
    return (
        attributed_df.select(inline("sections"))
        .groupBy("name")
        .agg(
            F.sum("n_tokens").alias("n_tokens"), F.sum("n_crossing").alias("n_crossing")
        )
    )
