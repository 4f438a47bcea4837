"""Parse delivered reference CSV files and compare them with the stored tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    forall,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tradeloom.functions.text import csv_fields, has_text, null_if_empty
from tradeloom.operators.reference import INSTRUMENT, valid_banks
from tradeloom.operators.relational import compute_once, first_per_key
from tradeloom.schemas import (
    BANK_FIELDS,
    CSV_HEADERS,
    SYMBOL_FIELDS,
    SOURCE_COLUMN_ALIASES,
)

# Each stored table's lookup key columns, and the id column that orders rows with duplicate keys.
LOOKUP_KEYS = {
    "banks": (("swift",), "bank_id"),
    "ccps": (("bic_code",), None),
    "exchanges": (("exchange",), None),
    "symbols": (INSTRUMENT, "symbol_id"),
}


def parse_delivery(
    lines: DataFrame, datasets: Sequence[str] = tuple(CSV_HEADERS)
) -> DataFrame:
    """Parse the non-empty data lines of ``datasets`` into a ``fields`` column.

    ``fields`` is null for corrupt lines, which have an unclosed quote or the wrong field count.
    """
    dataset = col("dataset")
    data = lines.filter(
        dataset.isin(*datasets) & (col("line_no") > 1) & (col("line") != "")
    )
    n_fields = coalesce(
        *(when(dataset == name, len(CSV_HEADERS[name])) for name in datasets)
    )
    parsed = compute_once(data, fields=csv_fields(col("line")))
    return parsed.withColumn("fields", when(size("fields") == n_fields, col("fields")))


def select_valid_rows(
    parsed: DataFrame, dataset: str, columns: Sequence[str]
) -> DataFrame:
    """Return the valid lines of one dataset as ``line_id`` and the given string ``columns``."""
    valid = parsed.filter((col("dataset") == dataset) & col("fields").isNotNull())
    return valid.select(
        "line_id", *(col("fields")[i].alias(c) for i, c in enumerate(columns))
    )


def dataset_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four converted tables as ``dataset`` and a ``fields`` array in header order."""
    dataset_dfs = (
        tables[name].select(lit(name).alias("dataset"), array(*header).alias("fields"))
        for name, header in CSV_HEADERS.items()
    )
    return reduce(DataFrame.union, dataset_dfs)


def _select_quarantined_lines(parsed: DataFrame, reason: Column) -> DataFrame:
    lines = parsed.withColumn("reason", reason).drop("fields")
    return lines.filter(col("reason").isNotNull())


def corrupt_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that could not be parsed into their dataset's fields."""
    return _select_quarantined_lines(parsed, when(col("fields").isNull(), "corrupt"))


def invalid_symbol_lines(parsed: DataFrame) -> DataFrame:
    """Return the delivered symbol lines rejected with reason ``corrupt`` or ``no_key``."""
    exchange, symbol = (col("fields")[SYMBOL_FIELDS.index(name)] for name in INSTRUMENT)
    reason = when(col("fields").isNull(), "corrupt")
    reason = reason.when(exchange.isNull() | symbol.isNull(), "no_key")
    return _select_quarantined_lines(parsed.filter(col("dataset") == "symbols"), reason)


def _empty_as_null(
    table: DataFrame, id_column: str, fields: Sequence[str]
) -> DataFrame:
    cleaned_columns = (null_if_empty(col(name)).alias(name) for name in fields)
    return table.select(col(id_column).alias("stored_id"), *cleaned_columns)


def _align_by_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pair each key's first ``stored`` and last ``delivered`` row, aggregating to avoid a join."""
    row = struct(*fields)
    return df.groupBy(*keys).agg(
        min_by(row, "stored_id").alias("stored"),
        max_by(row, "line_id").alias("delivered"),
    )


def _change_type(
    delivered_only_label: str, stored_only_label: str, changed_label: str
) -> Column:
    stored = col("stored")
    delivered = col("delivered")
    return (
        when(stored.isNull(), delivered_only_label)
        .when(delivered.isNull(), stored_only_label)
        .when(stored.eqNullSafe(delivered), "unchanged")
        .otherwise(changed_label)
    )


def merge_symbols(symbols: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert delivered symbols, replacing entire rows, and return one row per instrument.

    ``action`` is ``inserted``, ``kept`` (not delivered), ``unchanged`` or ``updated``.
    """
    stored = _empty_as_null(symbols, "symbol_id", SYMBOL_FIELDS)
    delivered = select_valid_rows(parsed, "symbols", SYMBOL_FIELDS)
    combined = stored.unionByName(delivered, allowMissingColumns=True).dropna(
        subset=INSTRUMENT
    )
    merged = _align_by_key(combined, INSTRUMENT, SYMBOL_FIELDS).select(
        coalesce("delivered", "stored").alias("row"),
        _change_type("inserted", "kept", "updated").alias("action"),
    )
    return merged.select("row.*", "action")


def deduplicate_symbols(symbols: DataFrame) -> DataFrame:
    """Keep the first stored row per instrument, converting empty strings to null."""
    keyed = _empty_as_null(symbols, "symbol_id", SYMBOL_FIELDS).dropna(
        subset=INSTRUMENT
    )
    return first_per_key(keyed, INSTRUMENT, "stored_id").withColumnRenamed(
        "stored_id", "symbol_id"
    )


def apply_symbol_revision(
    current: DataFrame, delivered: DataFrame, revision: int
) -> DataFrame:
    """Upsert a delivery into the symbol table. Both inputs must have one row per instrument.

    Existing instruments keep their ``symbol_id`` and ``added_in``; new ones get higher ids.
    """
    fields = struct(*SYMBOL_FIELDS)
    target = current.select(
        *INSTRUMENT, fields.alias("old"), "symbol_id", "added_in", "changed_in"
    )
    updates = delivered.dropna(subset=INSTRUMENT).select(
        *INSTRUMENT, fields.alias("new")
    )
    next_id = current.agg(coalesce(F.max("symbol_id") + 1, lit(0))).scalar()
    is_changed = col("new").isNotNull() & ~col("new").eqNullSafe(col("old"))
    merged = target.join(updates, INSTRUMENT, "full").withColumn(
        "row", coalesce("new", "old")
    )
    return merged.select(
        coalesce("symbol_id", next_id + monotonically_increasing_id()).alias(
            "symbol_id"
        ),
        "row.*",
        coalesce("added_in", lit(revision)).alias("added_in"),
        when(is_changed, revision).otherwise(col("changed_in")).alias("changed_in"),
    )


def compare_banks(banks: DataFrame, parsed: DataFrame) -> DataFrame:
    """Compare stored and delivered banks, returning one row per valid SWIFT code.

    ``change`` is ``added``, ``removed``, ``unchanged`` or ``changed``. Removed banks keep their
    stored values; all others use the delivered values.
    """
    stored = _empty_as_null(banks, "bank_id", BANK_FIELDS)
    delivered = select_valid_rows(parsed, "banks", BANK_FIELDS)
    combined = valid_banks(stored.unionByName(delivered, allowMissingColumns=True))
    compared = _align_by_key(combined, ["swift"], BANK_FIELDS).select(
        coalesce("delivered", "stored").alias("row"),
        _change_type("added", "removed", "changed").alias("change"),
    )
    return compared.select("row.*", "change")


def _union_keyed_rows(dataset: str, stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Union a dataset's stored and delivered rows in one schema, dropping rows without a key."""
    keys, id_column = LOOKUP_KEYS[dataset]
    fields = [name for name in stored.columns if name != id_column]
    values = array(*(coalesce(name, lit("")) for name in fields)).alias("texts")
    key = array(*keys)

    def project_rows(df: DataFrame, alias: str, rank: str | None) -> DataFrame:
        row = struct(
            (col(rank) if id_column else lit(0)).cast("bigint").alias("rank"), values
        )
        keyed = df.filter(forall(key, has_text))
        return keyed.select(
            lit(dataset).alias("dataset"), key.alias("key"), row.alias(alias)
        )

    stored_names = {
        source: target for target, source in SOURCE_COLUMN_ALIASES[dataset].items()
    }
    header = [stored_names.get(name, name.lower()) for name in CSV_HEADERS[dataset]]
    delivered = project_rows(
        select_valid_rows(parsed, dataset, header), "delivered", "line_id"
    )
    return project_rows(stored, "stored", id_column).unionByName(
        delivered, allowMissingColumns=True
    )


def summarize_delivery_changes(
    tables: Mapping[str, DataFrame], parsed: DataFrame
) -> DataFrame:
    """Count a delivery's key changes and its valid (``sound``) and ``corrupt`` lines per dataset.

    Each key is classified as ``added``, ``removed``, ``changed`` or ``unchanged`` using the row a
    lookup would return: the first by id, or the first in sort order for tables without ids. Empty
    strings and nulls compare equal.
    """
    combined = reduce(
        DataFrame.union, (_union_keyed_rows(*item, parsed) for item in tables.items())
    )
    first_rows = (F.min(side)["texts"].alias(side) for side in ("stored", "delivered"))
    aligned = combined.groupBy("dataset", "key").agg(*first_rows)
    keys = aligned.select(
        "dataset", _change_type("added", "removed", "changed").alias("outcome")
    )
    lines = parsed.select(
        "dataset", when(col("fields").isNull(), "corrupt").otherwise("sound")
    )
    outcomes = ("sound", "corrupt", "added", "removed", "changed", "unchanged")
    counts = (count_if(col("outcome") == name).alias(name) for name in outcomes)
    return keys.union(lines).groupBy("dataset").agg(*counts)


@dataclass(frozen=True)
class DeliveryLimits:
    """Maximum percentages of stored keys removed and of corrupt lines allowed in a delivery."""

    removed_percent: float = 25
    corrupt_percent: float = 15

    def met(self) -> Column:
        """Check whether a ``summarize_delivery_changes`` row is within both limits (inclusive)."""
        removed = col("removed")
        corrupt = col("corrupt")
        n_keys = removed + col("changed") + col("unchanged")
        n_lines = corrupt + col("sound")
        within_removal_limit = 100 * removed <= self.removed_percent * n_keys
        return within_removal_limit & (100 * corrupt <= self.corrupt_percent * n_lines)
