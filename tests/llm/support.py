"""Helpers for building small test corpora. All texts, insults and URLs are synthetic."""

import os
import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import assert_same_rows, collect_records

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Four little words here",
    "four LITTLE\twords\nhere ",
    "École İstanbul straße x   y \U0001f600\U0001f600 中文 \x00 z",
    "it's <|endoftext|> we'll   see\n\n\n  there ",
    "12 34 $$ ## 56",
    "same line\n\nsame line\n \nsame line\r\n" + "a b c d e f g h i " * 3,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count hash score label size path row epoch n_tokens features tokens token weight window "
    "fingerprint seed ticket host verdict kept found set_id digest origin shard draw first width "
    "checksum salt shingles example"
).split()


def rows_to_arrow(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows_to_arrow(rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def corpus(spark, texts) -> DataFrame:
    """Build a documents DataFrame from rows or auto-numbered texts, adding conflicting columns."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return with_conflicting_columns(table(spark, rows, SCHEMAS["documents"]))


def create_labels_df(spark, labels) -> DataFrame:
    return table(spark, labels, "doc_id long, label int")


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ta ri mo ne lu ka si pe"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


def list_shared_tables(spark) -> set[str]:
    """Return the names of the entries in the shared checkpoint directory."""
    return {
        path.name for path in Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    }


def assert_matches_sql(result_df: DataFrame, tables_dir, sql: str) -> None:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(tables_dir, name)}.parquet'"
        )
    cursor = connection.execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(collect_records(result_df), cursor.fetchall())
