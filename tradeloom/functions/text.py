"""Column functions for splitting and cleaning text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'


def has_text(text: Column) -> Column:
    """Return whether the text is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def capitalise(text: Column) -> Column:
    """Upper-case the first character and lower-case the rest, including later words."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def tokens(value: Column) -> Column:
    """Split on commas and drop trailing empty tokens; return null if none remain."""
    trimmed = regexp_replace(value, r"(?<!,),++\z", "")
    return split(
        null_if_empty(when(value.endswith(","), trimmed).otherwise(value)), ","
    )


def escape_line_breaks(text: Column) -> Column:
    """Backslash-escape line breaks and backslashes, so that the text fits on one line."""
    for char, escaped in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = replace(text, lit(char), lit(escaped))
    return text


def csv_fields(line: Column) -> Column:
    """Split a single-line CSV record into untrimmed fields, with empty fields as null.

    Returns null for an unterminated quote. ``from_csv`` would accept such a truncated line.
    """

    def unquote(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return null_if_empty(when(field.startswith('"'), unquoted).otherwise(field))

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    return when(is_well_formed, transform(fields, unquote))
