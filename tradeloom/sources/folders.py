"""Path and small-file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradeloom.workspace import frame_from_rows, new_scratch_path


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, for use by other libraries."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_file_sizes(spark: SparkSession, path: str, at_most: int) -> list[int]:
    """List file sizes under a path recursively, stopping after ``at_most`` files."""
    fs, hadoop_path = locate(spark, path)
    files = fs.listFiles(hadoop_path, True)
    sizes: list[int] = []
    while len(sizes) < at_most and files.hasNext():
        sizes.append(files.next().getLen())
    return sizes


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, target: str) -> bool:
    """Rename a file or folder and return whether it succeeded."""
    fs, hadoop_path = locate(spark, path)
    return fs.rename(hadoop_path, locate(spark, target)[1])


def _locate_without_checksums(spark: SparkSession, path: str):
    """Like ``locate``, but bypass local checksum files, which a partial write would invalidate."""
    fs, hadoop_path = locate(spark, path)
    is_local = fs.getUri().getScheme() == "file"
    return fs.getRawFileSystem() if is_local else fs, hadoop_path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file without a Spark job."""
    fs, hadoop_path = _locate_without_checksums(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(bytearray(text.encode()))


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file if absent, so that streams never read a partial file."""
    if not exists(spark, path):
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        write_text(spark, staging_path, text)
        if not rename(spark, staging_path, path):
            raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file without a Spark job."""
    fs, hadoop_path = _locate_without_checksums(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def read_output(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a job's output, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return frame_from_rows(spark, [], schema)
    return spark.read.load(path, file_format, schema, **options)


@contextmanager
def scratch_copy(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of ``frame`` to truncate lineage, and delete it on exit."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, purpose)
    frame.write.parquet(path)
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        fs, hadoop_path = locate(spark, path)
        fs.delete(hadoop_path, True)
