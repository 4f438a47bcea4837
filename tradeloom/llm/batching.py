"""Helpers for passing Arrow text batches and tokenizers to executor-side kernels."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm.kernels import texts
from tradeloom.llm.text import text_or_empty

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

BatchKernel = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(df: DataFrame, kernel: BatchKernel, schema: str) -> DataFrame:
    """Apply ``mapInArrow``, setting a session batch size suited to long texts if none is set."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(kernel, schema)


def map_texts(
    df: DataFrame,
    kernel: texts.TextKernel,
    schema: str,
    chunk_bytes: int = texts.CHUNK_BYTES,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Replace ``text`` and the columns in ``beside`` with ``kernel`` output matching ``schema``."""
    passthrough_df = df.drop("text", *beside)
    input_df = df.select(
        *passthrough_df.columns, text_or_empty().alias("text"), *beside
    )
    passthrough_fields = [
        f"`{name}` {data_type}" for name, data_type in passthrough_df.dtypes
    ]
    batch_kernel = partial(texts.per_text, kernel, ["text", *beside], chunk_bytes)
    return map_batches(input_df, batch_kernel, ", ".join([*passthrough_fields, schema]))


def broadcast_tokenizer(
    spark: SparkSession, path: str | None, special_as_text: bool
) -> Broadcast:
    """Broadcast a ``tokenizers`` file to the executors, defaulting to the one in ``TOKENIZER_DIR``.

    With ``special_as_text``, special-token strings in the input are encoded as ordinary text.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_config = {
        "definition": tokenizer_path.read_text("utf-8"),
        "special_as_text": special_as_text,
    }
    return spark.sparkContext.broadcast(tokenizer_config)
