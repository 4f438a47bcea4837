"""Writing and memory-mapping token id shards, each stored as three flat binary files."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext

from tradeloom.llm.kernels.encoding import get_cached_encoder
from tradeloom.llm.kernels.texts import iter_chunks

NO_DOC_ID = np.iinfo(np.int64).min
TOKENS_PER_READ = 1 << 20


def write_shard(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    width: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition, stream it to its own shard files and yield one manifest row."""
    chunks = iter_chunks(batches)
    if (first := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    n_documents = n_tokens = checksum = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.documents") as documents_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first], chunks):
            ids, counts = get_cached_encoder(tokenizer).ids(chunk["text"])
            tokens_file.write(
                np.insert(ids.astype(f"<u{width}"), np.cumsum(counts), end_id)
            )
            offsets_file.write((n_tokens + np.cumsum(counts + 1)).astype("<u8"))
            documents_file.write(
                chunk["doc_id"].fill_null(NO_DOC_ID).to_numpy().astype("<i8")
            )
            n_documents += len(counts)
            n_tokens += len(ids) + len(counts)
            checksum += chunk["checksum"].sum().as_py()
    row = {
        "shard": shard_id,
        "name": name,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([row | {"checksum": checksum}])


def _read_range(
    filesystem: fs.FileSystem, path: str, dtype: str, first: int, count: int
) -> np.ndarray:
    """Read a slice of a flat file, using a memory map if it is local and a range read otherwise."""
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    itemsize = np.dtype(dtype).itemsize
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        file.seek(first * itemsize)
        return np.frombuffer(file.read_buffer(count * itemsize), dtype, count)


def _read_block(
    folder: str, name: str, width: int, token_base: int, first: int, count: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    offsets = _read_range(
        filesystem, f"{path}.offsets", "<u8", first, count + 1
    ).astype(np.int64)
    doc_ids = _read_range(filesystem, f"{path}.documents", "<i8", first, count)
    splits = np.flatnonzero(np.diff(offsets[:-1] // TOKENS_PER_READ)) + 1
    for start, end in pairwise([0, *splits, count]):
        batch_offsets = offsets[start : end + 1] - offsets[start]
        ids = _read_range(
            filesystem,
            f"{path}.tokens",
            f"<u{width}",
            offsets[start],
            batch_offsets[-1],
        )
        buffers = [
            None,
            pa.py_buffer(4 * batch_offsets),
            pa.py_buffer(ids.astype("<u4")),
        ]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), end - start, buffers)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_ids[start:end], mask=doc_ids[start:end] == NO_DOC_ID
                ),
                "start": token_base + offsets[start:end],
                "n_tokens": np.diff(batch_offsets),
                "ids": packed_ids.cast(pa.binary()),
            }
        )


def read_blocks(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in the shard blocks assigned to this task."""
    for batch in batches:
        for block in batch.to_pylist():
            yield from _read_block(folder, **block)
