"""Read and write text, CSV and JSON files exchanged with other systems."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tradeloom.schemas import (
    BANK_FIELDS,
    BANK_SCHEMA,
    CSV_HEADERS,
    SYMBOL_FIELDS,
    SYMBOL_SCHEMA,
)
from tradeloom.sources import folders
from tradeloom.sources.admission import file_rate_limit_options
from tradeloom.workspace import materialize

# Standard CSV quoting (embedded quotes are doubled), with no whitespace trimming.
CSV_DIALECT = {
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from any field containing a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name``, ``line_no`` and ``line``, numbered from 1.

    ``line_id`` is sequential across files in name order. Lines are numbered within their split and
    offset by the line counts of earlier splits, so only one row per split is ever sorted.
    """
    keys = ["file_name", "split_start"]
    raw_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("counter"),
        col("value").alias("line"),
    )
    lines = materialize(raw_df, "lines")
    sizes = lines.groupBy(*keys).agg(
        count("*").alias("size"), F.max("counter").alias("last")
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets = sizes.select(
        *keys,
        (F.sum("size").over(Window.orderBy(*keys)) - col("last")).alias("overall"),
        (F.sum("size").over(file_window) - col("last")).alias("in_file"),
    )
    return lines.join(offsets, keys).select(
        (col("counter") + col("overall")).alias("line_id"),
        "file_name",
        (col("counter") + col("in_file")).alias("line_no"),
        "line",
    )


def read_reference_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw reference data lines from files or folders matching ``banks*``, ``ccps*``, etc."""
    datasets = [
        read_lines(spark, f"{folder}/{dataset}*").withColumn("dataset", lit(dataset))
        for dataset in CSV_HEADERS
        if folders.glob_paths(spark, f"{folder}/{dataset}*")
    ]
    if not datasets:
        raise FileNotFoundError(f"{folder} holds none of {', '.join(CSV_HEADERS)}")
    return reduce(DataFrame.unionByName, datasets)


def read_vector_stream(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream lines from the text files in a folder, using the ``vector_lines`` schema."""
    reader = spark.readStream.options(
        **file_rate_limit_options(spark, max_bytes=max_bytes)
    )
    return reader.text(folder, recursiveFileLookup=True).select(
        lit(None).cast("bigint").alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("arrival_time"),
        col("value").alias("line"),
    )


def round_trip_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a new, fully quoted CSV with a header and read it back.

    Values are preserved, except that empty strings become null.
    """
    # An explicit line separator preserves carriage returns inside values.
    dialect = CSV_DIALECT | {"header": "true", "lineSep": "\n"}
    df.write.options(**dialect).csv(path, quoteAll=True)
    return df.sparkSession.read.options(**dialect).csv(path, df.schema, multiLine=True)


def append_symbols(symbols: DataFrame, path: str) -> None:
    """Append symbols to a headerless CSV of the twelve symbol fields."""
    symbols.select(*SYMBOL_FIELDS).write.options(**CSV_DIALECT).csv(path, "append")


def write_symbols(symbols: DataFrame, path: str) -> None:
    """Write symbols as a new headerless CSV; fails if the path exists."""
    symbols.select(*SYMBOL_FIELDS).write.options(**CSV_DIALECT).csv(
        path, "errorifexists"
    )


def read_symbols(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless symbol CSV, or return an empty DataFrame if it does not exist."""
    return folders.read_output(
        spark, path, SYMBOL_SCHEMA, "csv", multiLine="true", **CSV_DIALECT
    )


def export_banks_json(banks: DataFrame, folder: str) -> str:
    """Overwrite the JSON export of the bank directory in ``folder`` and return its path."""
    path = f"{folder}/banks.json"
    banks.select(*BANK_FIELDS).write.json(path, "overwrite", ignoreNullFields=False)
    return path


def export_banks(banks: DataFrame, folder: str) -> DataFrame:
    """Overwrite the JSON and fully quoted CSV exports in ``folder`` and return the exported rows.

    The input is materialized first, so an upstream failure leaves the previous exports intact.
    """
    materialized_df = materialize(banks.select(*BANK_FIELDS), "banks")
    json_path = export_banks_json(materialized_df, folder)
    writer = materialized_df.write.options(**CSV_DIALECT)
    writer.csv(f"{folder}/banks.csv", "overwrite", header=True, quoteAll=True)
    return banks.sparkSession.read.json(json_path, BANK_SCHEMA)


def _merge_schemas(schemas: Sequence[StructType]) -> StructType:
    """Merge schemas recursively. Long/double conflicts widen to double, and others to string."""
    field_types: dict[str, set[DataType]] = defaultdict(set)
    for field in chain.from_iterable(schemas):
        field_types[field.name].add(field.dataType)

    def widen(dtypes: set[DataType]) -> DataType:
        if all(isinstance(dtype, StructType) for dtype in dtypes):
            return _merge_schemas(list(dtypes))
        if dtypes == {LongType(), DoubleType()}:
            return DoubleType()
        return dtypes.pop() if len(dtypes) == 1 else StringType()

    return StructType(
        [StructField(name, widen(field_types[name])) for name in sorted(field_types)]
    )


def infer_json_table(
    spark: SparkSession, path: str, expected: Sequence[str] = ()
) -> DataFrame:
    """Load JSON objects and infer their schema. Each file is JSON Lines or a single JSON array.

    Missing ``expected`` columns are added as nulls.
    """
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    lines = spark.read.text(path).select("value", "_metadata.file_path", position)
    file_formats = (
        lines.filter(col("value").rlike(r"\S"))
        .groupBy("file_path")
        .agg(min_by(col("value").rlike(r"\A\s*\["), "place"))
    )
    by_format = defaultdict(list)
    for file, is_array in file_formats.collect():
        by_format[is_array].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)))

    def read_json(schema: StructType | None) -> list[DataFrame]:
        return [
            spark.read.json(paths, schema, multiLine=multiline)
            for multiline, paths in by_format.items()
        ]

    dfs = read_json(None) or [spark.range(0).select()]
    if len(dfs) > 1:
        dfs = read_json(_merge_schemas([df.schema for df in dfs]))
    table = reduce(DataFrame.union, dfs)
    missing = {
        name: lit(None).cast("string") for name in expected if name not in table.columns
    }
    return table.withColumns(missing)
