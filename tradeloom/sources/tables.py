"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``.

Outputs of this library's jobs can also be read as input tables: converted reference files, a symbol
table revision, a published topic, and the typed, raw-message or consolidated archive.
"""

from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom.operators.messages import typed_trades
from tradeloom.schemas import (
    CONSOLIDATED_SCHEMA,
    TABLE_SCHEMAS,
    SOURCE_COLUMN_ALIASES,
    to_ddl,
)
from tradeloom.sources import folders
from tradeloom.sources.admission import file_rate_limit_options
from tradeloom.sources.compaction import CompactedTable

# A table in this size range may be a single row group but still benefit from parallelism.
REPARTITION_MIN_BYTES = 1 << 20
REPARTITION_MAX_BYTES = 128 << 20


class Tables(str):
    """A tables directory with per-table path overrides in ``elsewhere``. Usable as a plain path."""

    elsewhere: Mapping[str, str]

    def __new__(cls, folder: str, **overrides: str) -> Self:
        locations = super().__new__(cls, folder)
        locations.elsewhere = getattr(folder, "elsewhere", {}) | overrides
        return locations


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``tables_dir``, or its override if it has one."""
    return Tables(tables_dir).elsewhere.get(
        name, f"{tables_dir.rstrip('/')}/{name}.parquet"
    )


def repartition_if_unsplittable(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table that a single task would read. Large tables are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    sizes = folders.list_file_sizes(df.sparkSession, path, at_most=parallelism)
    if (
        len(sizes) < parallelism
        and REPARTITION_MIN_BYTES <= sum(sizes) <= REPARTITION_MAX_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def _read_with_stored_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with its inferred schema, falling back to ``schema`` for an empty directory."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema).parquet(path)
    if "timestamp_ntz" not in dict(df.dtypes).values():
        return df
    # Re-read timestamp_ntz columns as UTC; a cast would interpret them in the session time zone.
    dtypes = {
        name: dtype.replace("timestamp_ntz", "timestamp") for name, dtype in df.dtypes
    }
    return spark.read.schema(to_ddl(dtypes)).parquet(path)


def _require_columns(
    path: str, columns: Sequence[str], required: Sequence[str]
) -> None:
    present = {name.lower() for name in columns}
    if missing := [name for name in required if name.lower() not in present]:
        raise ValueError(f"{path} lacks the required columns {', '.join(missing)}")


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` and cast it to the schema of table ``name``. Raise if a column is missing."""
    consolidated = CompactedTable(spark, path, CONSOLIDATED_SCHEMA, "trade_date")
    if (
        name == "trade_legs"
        and not folders.is_file(spark, path)
        and consolidated.exists()
    ):
        row_id = "shiftleft(source_id, 1) + int(origin = 'stream') AS row_id"
        df = consolidated.read().selectExpr("*", row_id)
    else:
        df = _read_with_stored_schema(spark, path, TABLE_SCHEMAS[name])
    if name == "trade_legs" and ("fields", "variant") in df.dtypes:
        df = typed_trades(df)
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    columns = df.columns
    aliases = {
        col: alias
        for col, alias in SOURCE_COLUMN_ALIASES.get(name, {}).items()
        if alias in columns
    }
    source_columns = [
        col if col in columns else aliases.get(col, col) for col in schema.names
    ]
    _require_columns(path, columns, source_columns)
    casts = zip(source_columns, schema, strict=True)
    return df.selectExpr(
        *(
            f"CAST(`{col}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for col, field in casts
        )
    )


def read_table(
    spark: SparkSession, tables_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` to repartition a small table before expensive per-row work.
    """
    path = table_path(tables_dir, name)
    df = read_parquet(spark, path, name)
    return repartition_if_unsplittable(df, path) if spread else df


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory's existing and new files, reading each file once.

    Micro-batches are limited by file count or, by default, by bytes (see ``admission``). Raises if
    the existing files are missing a column of ``schema``.
    """
    columns = StructType.fromDDL(schema).names
    _require_columns(
        path, _read_with_stored_schema(spark, path, schema).columns, columns
    )
    rate_limits = file_rate_limit_options(spark, files_per_trigger, max_bytes)
    reader = spark.readStream.schema(schema).options(**rate_limits)
    if folders.is_file(spark, path):
        # The streaming file source requires a directory or glob, so match a single file by glob.
        parent, separator, filename = path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{filename}}}")
    is_partitioned = folders.glob_paths(spark, f"{path}/{{{','.join(columns)}}}=*")
    return reader.parquet(path, recursiveFileLookup=not is_partitioned).select(*columns)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table as a stream."""
    return stream_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])
