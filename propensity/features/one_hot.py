"""One-hot encoding with an indicator per category level, always followed by one for missing values."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml import feature as spark_features
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from propensity.features.levels import replace_levels
from propensity.features.stage import Stage
from propensity.functions.literals import quoted
from propensity.functions.values import as_level
from propensity.operators.columns import (
    with_sql_columns,
    build_column_exprs,
    melt,
    melt_categorical,
    aggregate_by,
    union_all,
)
from propensity.operators.lookups import (
    Lookup,
    join_lookups,
    broadcast_join,
    row_size_expr,
)
from propensity.operators.ordering import with_row_number
from propensity.runtime import create_local_df, materialize
from propensity.sources.parquet_files import arrow_location, write_row_groups

COLUMNS, VECTOR = "columns", "vector"

# Bytes a task buffers before flushing a row group, counting one byte per indicator.
_ROW_GROUP_BYTES = 96 << 20

# Spark column names are case-insensitive and dots denote nested fields, so use a sanitized prefix
# plus a hash of the level's exact bytes. ``legend()`` maps each name back to the full level.
_COLUMN_NAME = """concat(feature, '_', nvl(
    concat(left(regexp_replace(level_value, '[^0-9A-Za-z]+', '_'), 32), '_',
           left(sha2(concat(feature, '=', level_value), 256), 16)),
    'missing'))"""


@dataclass(eq=False)
class OneHotModel(Model, Stage):
    """Replaces each feature with its indicators. Unknown levels are encoded as all zeros.

    ``table`` maps each ``feature`` and ``level_value`` to a zero-based ``slot``, in UTF-8 byte order
    with missing last. ``form='columns'`` outputs one column per indicator. ``form='vector'`` outputs
    one sparse vector per feature, which suits high cardinality. All learners accept both formats.
    """

    table: DataFrame
    table_bytes: dict[str, int]
    widths: dict[str, int]
    form: str

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.form not in (COLUMNS, VECTOR):
            raise ValueError(
                f"form must be '{COLUMNS}' or '{VECTOR}', not {self.form!r}"
            )

    @classmethod
    def of_levels(
        cls, levels_df: DataFrame, features: Sequence[str], form: str = COLUMNS
    ) -> OneHotModel:
        """Build a model from distinct (``feature``, ``level_value``) rows. The missing level is optional."""
        missing_levels = [(name, None) for name in features]
        schema = "feature string, level_value string"
        non_null_df = levels_df.select("feature", "level_value").where(
            "level_value IS NOT NULL"
        )
        all_levels_df = materialize(
            non_null_df.union(
                create_local_df(levels_df.sparkSession, missing_levels, schema)
            )
        )
        stats_df = aggregate_by(
            all_levels_df,
            ["feature"],
            width="count(*)",
            size=f"sum({row_size_expr(all_levels_df)})",
        )
        feature_stats = {row.feature: row for row in stats_df.collect()}
        widths = {name: feature_stats[name].width for name in features}
        order_by = [asc_nulls_last("level_value")]
        numbered_df = with_row_number(
            all_levels_df, ["feature"], order_by, "slot", sum(widths.values())
        )
        lookup_df = materialize(
            with_sql_columns(numbered_df, {"slot": "int(slot - 1)"})
        )
        return cls(
            lookup_df,
            {name: feature_stats[name].size for name in features},
            widths,
            form,
        )

    def slots(self, dataset: DataFrame) -> DataFrame:
        """Replace each feature with the index of its active indicator, or null for unknown levels."""
        lookup_df = self.table.withColumnRenamed("slot", "encoded")
        return replace_levels(dataset, lookup_df, self.table_bytes)

    def describe(self, dataset: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``level_value``, ``slot`` and ``width`` in long format, per input row and ``feature``."""
        level_exprs = build_column_exprs(dataset, self.widths, as_level)
        melted_df = melt(dataset, level_exprs, "string", [quoted(key) for key in keys])
        join_keys = {"feature": "feature", "level_value": "value"}
        indexed_df = join_lookups(
            melted_df, Lookup(self.table, join_keys, sum(self.table_bytes.values()))
        )
        widths_df = create_local_df(
            dataset.sparkSession, self.widths.items(), "feature string, width int"
        )
        return broadcast_join(indexed_df, widths_df).selectExpr(
            *map(quoted, keys), "feature", "value AS level_value", "slot", "width"
        )

    def legend(self) -> DataFrame:
        """Return the slot table with a ``column_name`` derived only from ``feature`` and ``level_value``."""
        return with_sql_columns(self.table, {"column_name": _COLUMN_NAME})

    def matched_with(self, other: OneHotModel) -> OneHotModel:
        """Return a model restricted to the indicators whose column names also appear in ``other``."""
        common_df = self.legend().join(other.legend(), "column_name", "semi")
        return self.of_levels(common_df, list(self.widths), self.form)

    def indicators(self) -> dict[str, list[str]]:
        """Return each feature's column names in slot order. Raise if the total exceeds the pivot limit."""
        max_columns = int(self.table.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        if sum(self.widths.values()) > max_columns:
            raise ValueError(
                f"There are more levels than spark.sql.pivotMaxValues; use form='{VECTOR}'"
            )
        column_names = {name: [] for name in self.widths}
        for row in sorted(self.legend().collect(), key=lambda row: row.slot):
            column_names[row.feature].append(row.column_name)
        return column_names

    def write_encoded(self, dataset: DataFrame, folder: str) -> None:
        """Write ``transform(dataset)`` as a new Parquet table.

        Spark's writer processes rows cell by cell, which is slow for thousands of indicators. When
        Arrow can access the folder, each task instead builds and writes whole columns from slot indices.
        """
        if self.form == VECTOR or not arrow_location(dataset.sparkSession, folder):
            self.transform(dataset).write.parquet(folder)
            return
        indexed_df = self.slots(dataset)
        indicators = self.indicators()
        indicator_cols = [name for names in indicators.values() for name in names]
        empty_df = with_sql_columns(
            indexed_df.limit(0), dict.fromkeys(indicator_cols, "0")
        ).drop(*self.widths)
        output_cols = empty_df.columns
        input_cols = dataset.columns

        def encode_batches(batches: list[pa.RecordBatch]) -> pa.Table:
            table = pa.Table.from_batches(batches)
            dictionary = pa.array([0, 1], pa.int32())
            columns = dict(zip(table.column_names, table.columns))
            for feature, names in indicators.items():
                slots = table[feature].fill_null(-1).to_numpy()
                for slot, name in enumerate(names):
                    is_set = (slots == slot).view(np.int8)
                    columns[name] = pa.DictionaryArray.from_arrays(
                        is_set, dictionary, safe=False
                    )
            fields = [
                pa.field(name, columns[name].type, name in input_cols)
                for name in output_cols
            ]
            return pa.table(
                [columns[name] for name in output_cols], schema=pa.schema(fields)
            )

        def iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            buffer, buffer_bytes = [], 0
            for batch in batches:
                buffer.append(batch)
                if (
                    buffer_bytes := buffer_bytes
                    + batch.nbytes
                    + len(batch) * len(indicator_cols)
                ) >= _ROW_GROUP_BYTES:
                    yield encode_batches(buffer)
                    buffer, buffer_bytes = [], 0
            if buffer:
                yield encode_batches(buffer)

        # Omit the Arrow schema from the files so that all readers see the indicators as plain integers.
        options = {
            "store_schema": False,
            "use_dictionary": input_cols,
            "compression": "zstd",
        }
        write_row_groups(indexed_df, iter_row_groups, empty_df, folder, **options)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed_df = self.slots(dataset)
        if self.form == VECTOR:
            return _as_sparse_vectors(indexed_df, self.widths)
        indicator_exprs = {
            column: f"int({quoted(feature)} <=> {slot})"
            for feature, columns in self.indicators().items()
            for slot, column in enumerate(columns)
        }
        return with_sql_columns(indexed_df, indicator_exprs).drop(*self.widths)


@dataclass(eq=False)
class OneHotEncoder(Estimator, Stage):
    """Learns every level of ``features``. No level is dropped or pooled."""

    features: Sequence[str]
    form: str = COLUMNS

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        return self.fit_shared(dataset)

    def fit_shared(self, *samples: DataFrame) -> OneHotModel:
        """Fit on only the levels that occur in every sample.

        Equivalent to encoding each sample separately and keeping the common columns, without
        building the rest. A level absent from any sample cannot generalize to new data.
        """
        tagged_df = union_all(
            with_sql_columns(
                melt_categorical(sample_df, self.features), {"sample_no": str(index)}
            )
            for index, sample_df in enumerate(samples)
        )
        in_all_samples = " AND ".join(
            f"bool_or(sample_no = {index})" for index in range(len(samples))
        )
        levels_df = aggregate_by(
            tagged_df, ["feature", "value"], shared=in_all_samples
        ).where("shared")
        levels_df = levels_df.withColumnRenamed("value", "level_value")
        return OneHotModel.of_levels(levels_df, self.features, self.form)


def _as_sparse_vectors(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    if not widths:
        return rows
    slot_cols = {name: f"_slot_{index}" for index, name in enumerate(widths)}
    vector_cols = {name: f"_vector_{index}" for index, name in enumerate(widths)}

    def build_slot_column(name: str) -> Column:
        # Map null slots to an extra last category, which the encoder drops (dropLast).
        # Declaring the category count in the metadata saves the encoder a pass over the data.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": widths[name] + 1}}
        return expr(f"nvl({quoted(name)}, {widths[name]})").alias(
            slot_cols[name], metadata=metadata
        )

    indexed_df = rows.select("*", *map(build_slot_column, widths))
    encoder = spark_features.OneHotEncoder(
        inputCols=[*slot_cols.values()], outputCols=[*vector_cols.values()]
    )
    return with_sql_columns(
        encoder.fit(indexed_df).transform(indexed_df), vector_cols
    ).drop(*slot_cols.values(), *vector_cols.values())
