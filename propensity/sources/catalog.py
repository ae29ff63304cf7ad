"""The feature catalog: a manually maintained list of the columns to load and their feature types."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from propensity.sources.csv_files import read_csv

CONTINUOUS = "continuous"
CATEGORICAL = "categorical"

# A catalog describes a schema, so more entries than any table has columns indicates the wrong input.
_MAX_ENTRIES = 100_000


@dataclass(frozen=True)
class Catalog:
    """Entry counts per (feature, declared type) pair. Names and types are matched exactly."""

    entries: Mapping[tuple[str, str | None], int]

    @classmethod
    def from_table(cls, df: DataFrame) -> Catalog:
        """Build a catalog from a DataFrame with ``feature`` and ``data_type`` columns."""
        entries_df = df.select("feature", "data_type").where("feature IS NOT NULL")
        records = entries_df.take(_MAX_ENTRIES + 1)
        if len(records) > _MAX_ENTRIES:
            raise ValueError(
                f"A feature catalog cannot have more than {_MAX_ENTRIES} rows"
            )
        return cls(Counter(map(tuple, records)))

    @classmethod
    def from_csv(cls, spark: SparkSession, path: str) -> Catalog:
        """Read a catalog from a CSV file whose header includes ``Feature`` and ``DataType``."""
        df = read_csv(spark, path)
        return cls.from_table(
            df.selectExpr("Feature AS feature", "DataType AS data_type")
        )

    @property
    def listings(self) -> Counter[str]:
        """The number of catalog entries for each feature."""
        return Counter(feature for feature, _ in Counter(self.entries).elements())

    def listed(self, columns: Iterable[str]) -> list[str]:
        """Return the ``columns`` that appear in the catalog, preserving input order."""
        feature_counts = self.listings
        return [name for name in columns if name in feature_counts]

    def declared(self, data_type: str, columns: Iterable[str]) -> list[str]:
        """Return the ``columns`` declared as ``data_type`` by at least one catalog entry."""
        return [name for name in columns if (name, data_type) in self.entries]

    def not_declared(self, data_type: str, columns: Iterable[str]) -> list[str]:
        """Return the ``columns`` that appear in the catalog but are never declared as ``data_type``."""
        return [
            name
            for name in self.listed(columns)
            if (name, data_type) not in self.entries
        ]
