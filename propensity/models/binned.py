"""Binned representation of a training sample, with distributed aggregation over it.

Rows are packed into blocks of bounded size that are written once and stay cached on the executors.
Each pass applies a NumPy function to every block, and each task returns only the sum of its results.
Passes never re-plan the sample's query, and a lost executor's blocks are reloaded, not recomputed.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from propensity.functions.literals import quoted
from propensity.models.samples import Sample
from propensity.models.trees import Tree
from propensity.operators.distributions import compute_exact_cuts
from propensity.runtime import HISTOGRAM_BYTES, cached, stored_briefly

DEFAULT_BINS = 128
MAX_BINS = 1 << 16
DRAW_RANGE = 1 << 16

_BLOCK_SCHEMA = "bins binary, labels binary, hashes binary, state binary"
# Large enough to amortise NumPy call overhead, and small enough to fit in the CPU cache.
_BLOCK_ROWS = 1 << 15
_BLOCK_CELLS = 1 << 23
# Bin indices are far smaller than the raw values, so several input splits are coalesced into one task.
_SPLITS_PER_TASK = 16

# At least this many partial sums fit within the histogram size limit and are merged in one step.
_MIN_FAN_IN = 8


class Block(NamedTuple):
    """A batch of rows: bin indices by feature, labels, key hashes and per-row state (initially empty)."""

    bins: np.ndarray
    labels: np.ndarray
    hashes: np.ndarray
    state: np.ndarray


def row_draws(block: Block, stream: int) -> np.ndarray:
    """Return a uniform integer below ``DRAW_RANGE`` for each row, by multiply-shift hashing of its key.

    ``stream`` is a random 64-bit seed. Draws are deterministic across task retries and partitionings.
    """
    return ((block.hashes * np.uint64(stream | 1)) >> np.uint64(48)).view(np.int64)


def _rechunk_blocks(size: int, blocks: Iterable[Block]) -> Iterator[Block]:
    """Regroup the rows into blocks of ``size`` rows. The last block may be smaller."""
    buffer = None
    for block in blocks:
        buffer = (
            block
            if buffer is None
            else Block(*(np.concatenate(pair, -1) for pair in zip(buffer, block)))
        )
        while len(buffer.labels) >= size:
            yield Block(*(array[..., :size] for array in buffer))
            buffer = Block(*(array[..., size:] for array in buffer))
    if buffer is not None and len(buffer.labels):
        yield buffer


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [array.tobytes()] for name, array in block._asdict().items()}
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], bin_dtype: np.dtype
) -> Iterator[Block]:
    for batch in batches:
        for row in zip(*batch.columns):
            bins, labels, hashes, state = (value.as_buffer() for value in row)
            yield Block(
                np.frombuffer(bins, bin_dtype).reshape(-1, len(labels)),
                np.frombuffer(labels, np.bool_),
                np.frombuffer(hashes, np.uint64),
                np.frombuffer(state).reshape(-1, len(labels)),
            )


def _compress_histograms(histograms: np.ndarray) -> bytes:
    """Compress a task's histograms, whose bins are mostly empty or hold small counts."""
    return pa.compress(histograms, "zstd", asbytes=True)


def _merge_totals(partial_sums: Iterable[bytes], n_cells: int) -> np.ndarray:
    merged = np.zeros(n_cells)
    for compressed in partial_sums:
        merged += np.frombuffer(pa.decompress(compressed, merged.nbytes, "zstd"))
    return merged


class BinnedSample:
    """A sample cached as blocks of bin indices. Use as a context manager to release the cache on exit."""

    def __init__(self, sample: Sample, bins: int):
        if not sample.features:
            raise ValueError("Trees need at least one feature")
        cuts_by_feature = compute_exact_cuts(sample.rows, sample.features, bins)
        self.bins = 1 + max(map(len, cuts_by_feature.values()), default=0)
        self._bin_type = bin_dtype = np.min_scalar_type(self.bins - 1)
        self._cuts = cuts = np.full((len(sample.features), self.bins), np.inf)
        for row, name in zip(cuts, sample.features):
            row[: len(cuts_by_feature.get(name, []))] = cuts_by_feature.get(name, [])
        self._limit = HISTOGRAM_BYTES.get(sample.rows.sparkSession)

        def bin_batch(batch: pa.RecordBatch) -> Block:
            hashes, labels, *values = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            bin_indices = np.array(
                [np.searchsorted(*pair) for pair in zip(cuts, values)], bin_dtype
            )
            return Block(bin_indices, labels, hashes, np.zeros((0, len(labels))))

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_size = min(_BLOCK_ROWS, math.ceil(_BLOCK_CELLS / len(cuts)))
            return map(
                _serialize_block, _rechunk_blocks(block_size, map(bin_batch, batches))
            )

        neg_inf_sql = "double('-inf')"
        input_df = sample.rows.selectExpr(
            f"xxhash64({', '.join(map(quoted, sample.keys))}) AS hashes",
            f"{quoted(sample.label)} <=> 1 AS labels",
            *(
                f"nvl(nanvl(CAST({quoted(name)} AS DOUBLE), NULL), {neg_inf_sql}) AS feature_{index}"
                for index, name in enumerate(sample.features)
            ),
        )
        cores = input_df.sparkSession.sparkContext.defaultParallelism
        n_waves = max(
            math.ceil(input_df.rdd.getNumPartitions() / (cores * _SPLITS_PER_TASK)), 1
        )
        self._resources = ExitStack()
        self._go_on_from(
            input_df.coalesce(n_waves * cores).mapInArrow(to_blocks, _BLOCK_SCHEMA)
        )

    def __enter__(self) -> BinnedSample:
        return self

    def __exit__(self, *_: object) -> None:
        self._resources.close()

    @property
    def cells_per_pass(self) -> int:
        """The maximum number of cells that a single call to ``sum`` should produce."""
        return self._limit // (8 * _MIN_FAN_IN)

    def sum(
        self, accumulate_fn: Callable[[Block, np.ndarray], None], n_cells: int
    ) -> np.ndarray:
        """Aggregate all blocks into an array of ``n_cells`` sums, which ``accumulate_fn`` updates in place.

        Partial sums are tree-reduced with shuffles until the remainder fits the histogram size limit.
        """
        bin_dtype = self._bin_type

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n_cells)
            for block in _deserialize_blocks(batches, bin_dtype):
                accumulate_fn(block, total)
            yield pa.record_batch({"total": [_compress_histograms(total)]})

        def merge_group(group: pa.Table) -> pa.Table:
            total = _merge_totals(group["total"].to_pylist(), n_cells)
            return pa.table(
                {"part": group["part"][:1], "total": [_compress_histograms(total)]}
            )

        sums_df = self._blocks.mapInArrow(sum_partition, "total binary")
        n_partials = self._tasks
        fan_in = max(self._limit // (8 * n_cells), 2)
        if n_partials > fan_in:
            sums_df = sums_df.withColumn("part", spark_partition_id())
        while n_partials > fan_in:
            n_partials = math.ceil(n_partials / fan_in)
            grouped = sums_df.selectExpr(
                f"part % {n_partials} AS part", "total"
            ).groupBy("part")
            sums_df = grouped.applyInArrow(merge_group, "part int, total binary")
        return _merge_totals((row.total for row in sums_df.collect()), n_cells)

    def write_state(self, state_fn: Callable[[Block], np.ndarray]) -> None:
        """Checkpoint the blocks with the state from ``state_fn`` and release the previous copy."""
        self._go_on_from(self._blocks_with(state_fn))

    def _go_on_from(self, blocks_df: DataFrame) -> None:
        with self._resources.pop_all():
            stored_df = self._resources.enter_context(stored_briefly(blocks_df))
        self._tasks = stored_df.rdd.getNumPartitions()
        self._blocks = self._resources.enter_context(cached(stored_df))

    @contextmanager
    def with_state(
        self, state_fn: Callable[[Block], np.ndarray]
    ) -> Iterator[BinnedSample]:
        """Yield a copy with the state from ``state_fn``, computed once and cached until the context exits."""
        updated = copy.copy(self)
        with cached(self._blocks_with(state_fn)) as updated._blocks:
            yield updated

    def _blocks_with(self, state_fn: Callable[[Block], np.ndarray]) -> DataFrame:
        bin_dtype = self._bin_type

        def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches, bin_dtype):
                yield _serialize_block(block._replace(state=state_fn(block)))

        return self._blocks.mapInArrow(update_state, _BLOCK_SCHEMA)

    def with_real_thresholds(self, tree: Tree) -> Tree:
        """Return the tree with its thresholds converted from bin indices to feature values."""
        bin_indices = np.minimum(tree.threshold, self.bins - 1).astype(np.intp)
        return tree._replace(threshold=self._cuts[tree.feature, bin_indices])
