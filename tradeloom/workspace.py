"""Store intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from itertools import batched, chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROWS_IN_MEMORY = 20_000


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tradeloom-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder shared by the whole cluster"
        )
    sc.setCheckpointDir(_get_process_temp_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back, so that it is computed once."""
    path = new_scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def frame_from_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from generated rows, such as fitted models.

    Large inputs spill to the shared folder in batches to avoid holding all rows in memory.
    """
    spark_schema = StructType.fromDDL(schema)

    def create_batch_df(batch: Iterable[Mapping[str, Any]]) -> DataFrame:
        table = pa.Table.from_pylist(list(batch), to_arrow_schema(spark_schema))
        return spark.createDataFrame(table, spark_schema)

    batches = batched(rows, ROWS_IN_MEMORY)
    first_batch = next(batches, ())
    if len(first_batch) < ROWS_IN_MEMORY:
        return create_batch_df(first_batch)
    path = new_scratch_path(spark, "rows")
    for batch in chain([first_batch], batches):
        create_batch_df(batch).write.mode("append").parquet(path)
    return spark.read.schema(spark_schema).parquet(path)
