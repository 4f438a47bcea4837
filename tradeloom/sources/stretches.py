"""Streaming data partitioned by time bucket, so that any batch can be re-read cheaply."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from tradeloom.functions.numbers import floor_div
from tradeloom.functions.timestamps import batch_end_millis
from tradeloom.sources import folders


def _parse_partition_number(path: str) -> int:
    return int(path.rpartition("=")[2])


@dataclass(frozen=True)
class TimeBucketedTable:
    """A Parquet table partitioned as ``stretch=<time bucket>/delivery=<micro-batch ID>``.

    Batches are keyed by end time in epoch milliseconds.
    """

    spark: SparkSession
    path: str
    batch_seconds: int
    batches_per_stretch: int = 60

    @property
    def batch_millis(self) -> int:
        """The batch interval in milliseconds."""
        return self.batch_seconds * 1_000

    def stretch_of(self, batch: int) -> int:
        """Return the time bucket that contains a batch."""
        return batch // (self.batch_millis * self.batches_per_stretch)

    def add(self, df: DataFrame, micro_batch_id: int) -> list[int]:
        """Write rows to ``arrival_time`` buckets idempotently and return their batch end times."""
        observation = Observation()
        batched_df = df.withColumn(
            "batch", batch_end_millis(col("arrival_time"), self.batch_seconds)
        ).observe(observation, collect_set("batch").alias("batches"))
        bucket = floor_div(col("batch"), self.batch_millis * self.batches_per_stretch)
        writer = batched_df.withColumns(
            {"stretch": bucket, "delivery": lit(micro_batch_id)}
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", ["stretch", "delivery"]
        )
        return sorted(observation.get.get("batches", ()))

    def deliveries(self, bucket: int, micro_batch_ids: range) -> list[str]:
        """Return the partition paths that the given micro-batches wrote in a time bucket."""
        paths = folders.glob_paths(
            self.spark, f"{self.path}/stretch={bucket}/delivery=*"
        )
        return [
            path for path in paths if _parse_partition_number(path) in micro_batch_ids
        ]

    def batches_between(self, first: int, last: int) -> list[int]:
        """Return the batches in ``[first, last]`` that fall within an existing time bucket."""
        width = self.batch_millis * self.batches_per_stretch
        bucket_paths = folders.glob_paths(self.spark, f"{self.path}/stretch=*")
        bucket_starts = (_parse_partition_number(path) * width for path in bucket_paths)
        return [
            batch
            for start in bucket_starts
            for batch in range(
                max(start, first), min(start + width, last + 1), self.batch_millis
            )
        ]

    def read(self, paths: list[str], schema: str, batches: Iterable[int]) -> DataFrame:
        """Read the given batches from ``paths``, with the ``schema`` columns plus ``batch``."""
        df = self.spark.read.load(
            paths, "parquet", f"{schema}, batch bigint", recursiveFileLookup=True
        )
        return df.filter(f"batch IN ({', '.join(map(str, batches))})")
