"""Utilities for applying vectorised Python functions to a text column in size-bounded slices."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from propensity.llm.words import to_utf8_buffers

SLICE_BYTES = 1 << 20
# Fixed overhead added to each row's text size, which also caps the number of rows per slice.
_ROW_OVERHEAD_BYTES = 64


def sanitize_text(text_col: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def slices_by_size(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices of about ``slice_bytes`` bytes each, without splitting any text."""
    _, offsets = to_utf8_buffers(texts)
    slice_ids = (
        offsets[:-1] + _ROW_OVERHEAD_BYTES * np.arange(len(texts))
    ) // slice_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def split_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by the byte size of their ``text`` column."""
    for batch in batches:
        _release_unused_memory()
        yield from (
            batch[row_slice] for row_slice in slices_by_size(batch["text"], slice_bytes)
        )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to one slice of non-null texts at a time, returning one value per row."""

    @arrow_udf(schema)
    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slices_by_size(texts, slice_bytes)]
        )
        _release_unused_memory()
        return values

    return apply(sanitize_text(text_col))


def make_struct_array(fields: Mapping[str, Any]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def cache_per_worker[Built](
    factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that lazily caches ``factory(*args)`` per Python worker.

    The arguments should be plain, fixed-size data.
    """
    broadcast_state = SparkSession.active().sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
            _release_unused_memory()
        return state["built"]

    return get_or_create


def _release_unused_memory() -> None:
    """Return unused Arrow and glibc memory to the OS.

    Workers are reused across tasks, so these allocators would otherwise retain each worker's peak memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
