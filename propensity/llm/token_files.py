"""Parallel writing and reading of a corpus as files of bit-packed token ids.

A folder holds ``ids/*.bin`` in the ``packed_ids`` format, and a Parquet table ``manifest`` that
lists each ``file`` with its ``n_documents``, ``n_ids`` and ``start``, its global token offset.
Tasks access the files through ``pyarrow.fs``, so the folder may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, xxhash64
from tokenizers import Tokenizer

from propensity.files import qualify_path, list_names
from propensity.llm.arrays import lengths_to_offsets
from propensity.llm.batches import cache_per_worker, split_batches, sanitize_text
from propensity.llm.frames import ScratchTables, get_shuffle_partitions
from propensity.llm.packed_ids import PackedIds, bits_per_id, write_packed
from propensity.llm.vocabulary import (
    CHUNKED_SLICE_BYTES,
    ChunkCache,
    added_tokens,
    split_into_chunks,
    is_byte_level,
    load_tokenizer,
    read_definition,
    merge_chunks,
)
from propensity.llm.words import to_utf8_buffers

_ID_BYTES = 4


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    order: Sequence[Column | str] = ("doc_id",),
    ids_per_file: int = 1 << 23,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids in ascending ``order``.

    Every row is written, including duplicates. Nulls in ``order`` sort first, and ties are broken by
    a hash of the text. A null or empty text produces only ``end_id``. A document is never split across
    files, so a file can exceed ``ids_per_file``. Empty input produces an empty manifest. Other
    columns are ignored. The folder must be new or empty.

    Each file is committed by a rename, and task retries are idempotent: same names, same content.
    The manifest is written last, so its presence marks the folder as complete.
    """
    folder = qualify_path(docs.sparkSession, folder)
    if list_names(docs.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    definition = read_definition(tokenizer_path)
    bit_width = bits_per_id(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    get_encoder = cache_per_worker(text_encoder, definition, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        encoded = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_encoder()(batch["text"])}
            )
            for batch in split_batches(batches, CHUNKED_SLICE_BYTES)
        )
        for file_index, buffer in enumerate(_group_into_files(encoded, ids_per_file)):
            name = f"{partition_id:07d}-{file_index:05d}.bin"
            n_ids = _write_file(folder, name, buffer, bit_width)
            file_stats = {
                "n_documents": len(buffer.doc_ids),
                "n_ids": n_ids,
                "start": offset,
            }
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "file": name, **file_stats}]
            )
            offset += n_ids

    # The input partition id is the final tiebreaker, so heavily duplicated rows still spread across tasks.
    sort_key = struct(*order, xxhash64("text"), spark_partition_id())
    keyed_df = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        sort_key.alias("place"),
    )
    schema = "task bigint, file string, n_documents bigint, n_ids bigint, start bigint"
    with ScratchTables() as scratch:
        files = scratch.store(
            keyed_df.orderBy("place").drop("place").mapInArrow(write_partition, schema)
        )
        _with_global_offsets(files).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is an array, or with ``as_bytes``
    a binary value of little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                packed = PackedIds(file)
                ids, offsets = packed.ids(0, len(packed)), packed.starts
            ids_per_doc = (
                _as_binary(ids, offsets) if as_bytes else _as_lists(ids, offsets)
            )
            columns = [
                packed.doc_ids,
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                ids_per_doc,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read_partition, schema
    )


def text_encoder(definition: str, end_id: int) -> Callable[[pa.Array], pa.Array]:
    """Build a batch encoder that maps each text to a binary value of 32-bit ids ending in ``end_id``."""
    tokenizer = load_tokenizer(definition)
    special_tokens = added_tokens(tokenizer)
    use_chunking = is_byte_level(definition)
    end_bytes = array("I", [end_id]).tobytes()
    # A byte-level token represents each of its bytes as one character.
    token_byte_lengths = np.zeros(1 + max(tokenizer.get_vocab().values()), np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_byte_lengths[token_id] = len(
            token.encode() if token in special_tokens else token
        )

    def encode(texts: Iterable[str]) -> Iterator[bytes]:
        for batch in batched(texts, 64):
            encodings = tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            yield from (array("I", encoding.ids).tobytes() for encoding in encodings)

    @ChunkCache
    def encode_chunks(chunks: list[str]) -> Iterator[bytes]:
        """Encode merged chunks, as the library is faster on long strings, then split the ids by byte length."""
        ids = b"".join(encode(merge_chunks(chunks)))
        token_byte_offsets = lengths_to_offsets(
            token_byte_lengths[np.frombuffer(ids, np.uint32)]
        )
        splits = _ID_BYTES * np.searchsorted(
            token_byte_offsets, to_utf8_buffers(pa.array(chunks, pa.string()))[1]
        )
        return (ids[start:stop] for start, stop in pairwise(splits.tolist()))

    def encode_texts(texts: pa.Array) -> pa.Array:
        if use_chunking:
            chunks = split_into_chunks(texts, special_tokens)
            ids, offsets = to_utf8_buffers(
                pa.array(encode_chunks(chunks.distinct), pa.binary()).take(chunks.codes)
            )
            encoded = _as_binary(ids, offsets[chunks.offsets] // _ID_BYTES)
        else:
            encoded = pa.array(list(encode(texts.to_pylist())), pa.binary())
        return pc.binary_join_element_wise(encoded, end_bytes, b"")

    return encode_texts


class _FileBuffer:
    """Documents buffered for the next file. Token ids share one buffer to avoid a second copy in memory."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.doc_ids, self.lengths, self.ids = [], [], bytearray()

    def extend(self, documents: pa.RecordBatch) -> None:
        data, offsets = to_utf8_buffers(documents["ids"])
        self.doc_ids += documents["doc_id"].to_pylist()
        self.lengths += (np.diff(offsets) // _ID_BYTES).tolist()
        self.ids += data.data


def _group_into_files(
    batches: Iterator[pa.RecordBatch], ids_per_file: int
) -> Iterator[_FileBuffer]:
    """Group documents into files by their starting token offset, regardless of batch boundaries."""
    buffer = _FileBuffer()
    current_file_index = 0
    base_offset = 0
    for batch in batches:
        offsets = base_offset + to_utf8_buffers(batch["ids"])[1] // _ID_BYTES
        file_groups = np.unique(
            offsets[:-1] // ids_per_file, return_index=True, return_counts=True
        )
        for file_index, first_row, n_rows in zip(*file_groups):
            if file_index != current_file_index:
                yield buffer
                buffer.clear()
                current_file_index = file_index
            buffer.extend(batch.slice(first_row, n_rows))
        base_offset = offsets[-1]
    if buffer.doc_ids:
        yield buffer


def _write_file(folder: str, name: str, buffer: _FileBuffer, bit_width: int) -> int:
    ids = np.frombuffer(buffer.ids, np.uint32)
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        write_packed(
            file,
            pa.array(buffer.doc_ids, pa.int64()),
            np.array(buffer.lengths),
            ids,
            bit_width,
        )
    fs.move(temp_path, f"{path}/{name}")
    return len(ids)


def _with_global_offsets(files: DataFrame) -> DataFrame:
    """Convert task-local offsets to global offsets. The unpartitioned window has only one row per task."""
    task_totals = files.groupBy("task").agg(F.sum("n_ids").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    joined = files.join(
        broadcast(task_totals.select("task", task_offset.alias("earlier"))), "task"
    )
    return joined.selectExpr("file", "n_documents", "n_ids", "earlier + start AS start")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the filesystem and ``ids`` path for a qualified Hadoop path, which unlike a URI is unescaped."""
    if folder.startswith("file:"):
        return LocalFileSystem(), f"{folder.removeprefix('file:')}/ids"
    return FileSystem.from_uri(f"{folder}/ids".replace("s3a://", "s3://", 1))


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * _ID_BYTES), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _as_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.view(np.int32))
