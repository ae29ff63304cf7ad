"""Training samples (a DataFrame with its feature, label and key columns) and class weights."""

from __future__ import annotations

import dataclasses
import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from propensity.functions.literals import double, quoted
from propensity.models.vectors import expand_feature_names, with_slots
from propensity.operators.columns import (
    with_sql_columns,
    select_columns,
    response_counts,
)
from propensity.operators.duplicates import deduplicate_features
from propensity.runtime import cached

# A fit makes dozens of passes, and below this many cells a task's startup overhead exceeds its runtime.
_MIN_CELLS_PER_TASK = 200_000
# Approximate cap on the input of one task, regardless of sample size: 64 MB of doubles.
_MAX_CELLS_PER_TASK = 8_000_000
# Executor memory budget per core for the copies cached by concurrent fits: 128 MB of doubles.
_MAX_CELLS_PER_CORE = 16_000_000


class ClassWeights(NamedTuple):
    negative: float
    positive: float

    def sql(self, label: str) -> str:
        return (
            f"IF({quoted(label)} = 1, {double(self.positive)}, {double(self.negative)})"
        )


class ClassCounts(NamedTuple):
    rows: int
    positives: int

    @classmethod
    def of(cls, rows: DataFrame, label: str) -> ClassCounts:
        return cls(*response_counts(rows, [], label).first())

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.rows

    @property
    def balanced_weights(self) -> ClassWeights:
        """Inverse class frequencies, scaled so that the two weights average 1."""
        row_count = max(self.rows, 1)
        return ClassWeights(
            2 * self.positives / row_count, 2 * (self.rows - self.positives) / row_count
        )


def with_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column that gives both classes the same total weight."""
    return with_sql_columns(
        rows, {"weight": ClassCounts.of(rows, label).balanced_weights.sql(label)}
    )


@dataclass(frozen=True)
class Sample:
    """A DataFrame with numeric or vector ``features``, a 0/1 ``label`` and ``keys`` that identify each row."""

    rows: DataFrame
    features: Sequence[str]
    label: str
    keys: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, label: str, keys: Sequence[str]) -> Sample:
        """Create a sample that uses every column except the label and keys as a feature."""
        return cls(
            rows,
            [name for name in rows.columns if name not in (label, *keys)],
            label,
            keys,
        )

    def with_rows(self, rows: DataFrame) -> Sample:
        """Return a sample with the same column roles over another DataFrame, such as a holdout set."""
        return Sample(rows, self.features, self.label, self.keys)

    def without_duplicate_features(self) -> Sample:
        """Deduplicate features that are equal on every row, keeping the last of each group."""
        features = deduplicate_features(self.rows, self.features, self.keys)
        return dataclasses.replace(self, features=features)

    @contextmanager
    def held(self) -> Iterator[HeldSample]:
        """Cache the sample for repeated passes, repartitioning as needed for task size and parallelism."""
        df = select_columns(self.rows, [*self.keys, *self.features, self.label])
        partition_counts = response_counts(
            with_sql_columns(df, {"_split": "spark_partition_id()"}),
            ["_split"],
            self.label,
        )
        totals = partition_counts.selectExpr(
            "sum(row_count)", "sum(positives)", "max(row_count)"
        ).first()
        row_count, positives, max_partition_rows = (total or 0 for total in totals)
        counts = ClassCounts(row_count, positives)
        num_cells = max(counts.rows * len(self.features), 1)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(num_cells / (num_cores * _MAX_CELLS_PER_TASK))
        num_tasks = math.ceil(num_cells / _MIN_CELLS_PER_TASK)
        has_oversized_partition = (
            max_partition_rows * len(self.features) > _MAX_CELLS_PER_TASK
        )
        if (
            has_oversized_partition
            or min(num_tasks, df.rdd.getNumPartitions()) <= num_cores
        ):
            df = df.repartition(
                min(num_tasks, num_waves * num_cores), *map(quoted, self.keys)
            )
        copy_semaphore = threading.Semaphore(
            max(num_cores * _MAX_CELLS_PER_CORE // num_cells, 1)
        )
        with cached(df):
            yield HeldSample(
                df, self.features, self.label, self.keys, counts, copy_semaphore
            )


@dataclass(frozen=True)
class HeldSample(Sample):
    """A cached sample with its class counts.

    Each fit caches its own copy of the data. Acquiring the ``room_for_copy`` semaphore during a fit
    lets many fits run concurrently on a small sample and serializes them on a large one.
    """

    counts: ClassCounts
    room_for_copy: threading.Semaphore

    def in_tasks_of(self, cells_per_task: int) -> HeldSample:
        """Coalesce a small sample to about ``cells_per_task``, for fits that make many cheap passes."""
        num_partitions = max(
            math.ceil(self.counts.rows * len(self.features) / cells_per_task), 1
        )
        if 2 * num_partitions > self.rows.sparkSession.sparkContext.defaultParallelism:
            return self
        return dataclasses.replace(self, rows=self.rows.coalesce(num_partitions))

    def without_vectors(self) -> HeldSample:
        """Expand each vector feature into one scalar feature per slot."""
        features = expand_feature_names(self.rows, self.features)
        return dataclasses.replace(
            self, rows=with_slots(self.rows, features), features=features
        )

    def where(self, condition: str) -> HeldSample:
        filtered_df = self.rows.where(condition)
        return dataclasses.replace(
            self, rows=filtered_df, counts=ClassCounts.of(filtered_df, self.label)
        )
