"""Versioned tables over plain Spark output folders, with atomic, exactly-once batch commits.

A batch writes new folders and then commits by publishing a small manifest that lists the current
folders of every table. Until then readers see the previous snapshot, so a job can stop at any point
and be rerun. A store supports only one writing job at a time.

Manifests stay small as history grows: earlier batches are tracked by marker files, and appended
folders are compacted in tiers. A superseded folder is retained for one more batch, for in-flight
readers, and is then deleted if this process wrote it. ``unused_folders`` lists the rest.
"""

from __future__ import annotations

import bisect
import copy
import hashlib
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensity import files
from propensity.sources.parquet_files import input_files

# Compaction threshold: this many folders in one tier are merged into one folder in the next.
# After n batches, a row has been rewritten at most log(n, FOLDERS_PER_TIER) times.
FOLDERS_PER_TIER = 16

_log = logging.getLogger(__name__)
_written_here: dict[str, files.ManagedFolder] = {}


class PendingBatch(NamedTuple):
    """Rows not yet committed to a store, and the batch IDs to record for them."""

    ids: list[str]
    rows: DataFrame


class TableStore:
    """A snapshot of the named tables in one folder, as of opening or this instance's last commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = self._latest_version()
        self._manifest = {"batch": [], "tables": {}, "superseded": []}
        if self.version:
            self._manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )

    def has_batch(self, batch_id: str) -> bool:
        return (
            files.exists(self.spark, self._marker_path(batch_id))
            or batch_id in self._manifest["batch"]
        )

    def skips(self, batch_id: str | Sequence[str]) -> bool:
        """Return whether the batch was already committed, logging a warning if so."""
        is_replay = all(map(self.has_batch, _as_list(batch_id)))
        if is_replay:
            _log.warning(
                "Batch %s is skipped, because %s already has it", batch_id, self.folder
            )
        return is_replay

    def new_delivery(
        self, path: str, batch_id: str | None = None
    ) -> PendingBatch | None:
        """Return the unprocessed Parquet files at ``path`` as a batch, or None if there are none.

        If ``batch_id`` is given, all files are tracked under that ID instead of by file fingerprint.
        """
        df = self.spark.read.parquet(path)
        if batch_id:
            return None if self.skips(batch_id) else PendingBatch([batch_id], df)
        all_files = input_files(df)
        new_files = {
            file_id: file
            for file_id, file in all_files.items()
            if not self.has_batch(file_id)
        }
        if len(new_files) == len(all_files):
            return PendingBatch(list(new_files), df)
        _log.warning(
            "%d files of %s are skipped: %s has them",
            len(all_files) - len(new_files),
            path,
            self.folder,
        )
        reader = self.spark.read.schema(df.schema).option("basePath", path)
        return (
            PendingBatch(list(new_files), reader.parquet(*new_files.values()))
            if new_files
            else None
        )

    def has_table(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def paths(self, name: str) -> list[str]:
        """Return the table's data folders in the current snapshot."""
        if not self.has_table(name):
            raise FileNotFoundError(
                f"No table {name} has been published in {self.folder}"
            )
        return [
            f"{self.folder}/{part}" for part in self._manifest["tables"][name]["tiers"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. The next batch does not affect the returned DataFrame."""
        paths = self.paths(name)
        schema = StructType.fromJson(self._manifest["tables"][name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which are safe to delete while no job is using the store."""
        return [
            path
            for name in self._manifest["tables"]
            for child in files.list_names(self.spark, f"{self.folder}/{name}")
            if (path := f"{self.folder}/{name}/{child}") not in self.paths(name)
        ]

    @contextmanager
    def batch(self, batch_id: str | Sequence[str] = ()) -> Iterator[Batch]:
        """Stage changes and commit them atomically if the block exits without an error."""
        if any(map(self.has_batch, _as_list(batch_id))):
            raise ValueError(f"Batch {batch_id} is already part of {self.folder}")
        prev_manifest = self._manifest
        batch = Batch(self.folder, copy.deepcopy(self._manifest["tables"]))
        yield batch
        for committed_id in prev_manifest["batch"]:
            files.touch(self.spark, self._marker_path(committed_id))
        manifest = {
            "batch": _as_list(batch_id),
            "tables": batch.tables,
            "superseded": batch.superseded,
        }
        files.publish_text(
            self.spark, self._manifest_path(self.version + 1), json.dumps(manifest)
        )
        self._manifest, self.version = manifest, self.version + 1
        for part in prev_manifest["superseded"]:
            if managed_folder := _written_here.pop(f"{self.folder}/{part}", None):
                managed_folder.remove()

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:010d}.json"

    def _marker_path(self, batch_id: str) -> str:
        return f"{self.folder}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; versions are contiguous, so no listing is needed."""

        def is_absent(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_absent(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_absent)


class Batch:
    """Staged changes to a store that have been written but not yet committed."""

    def __init__(self, folder: str, tables: dict):
        self._folder = folder
        self.tables = tables
        self.superseded: list[str] = []

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.superseded.extend(self.tables.pop(name, {}).get("tiers", ()))
        self.append(name, rows)

    def append(
        self,
        name: str,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append ``rows`` to the table and return them as read back from storage.

        During compaction, ``combine`` may aggregate or deduplicate earlier rows into an equivalent set.
        """
        tiers = self.tables.setdefault(
            name, {"schema": rows.schema.jsonValue(), "tiers": {}}
        )["tiers"]
        reader, tier = rows.sparkSession.read.schema(rows.schema), 0
        while (
            len(tier_parts := [part for part in tiers if tiers[part] == tier])
            >= FOLDERS_PER_TIER
        ):
            tier += 1
            compacted_df = combine(
                reader.parquet(*(f"{self._folder}/{part}" for part in tier_parts))
            )
            tiers[self._write(name, compacted_df)] = tier
            self.superseded.extend(tier_parts)
            for part in tier_parts:
                del tiers[part]
        part = self._write(name, rows)
        tiers[part] = 0
        return reader.parquet(f"{self._folder}/{part}")

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = files.ManagedFolder(
            rows.sparkSession, f"{self._folder}/{name}", "rows"
        )
        _written_here[folder.path] = folder
        rows.write.mode("append").parquet(folder.path)
        return folder.path.removeprefix(f"{self._folder}/")


def _as_list(batch_id: str | Sequence[str]) -> list[str]:
    return [batch_id] if isinstance(batch_id, str) else list(batch_id)
