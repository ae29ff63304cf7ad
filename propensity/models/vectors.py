"""Helpers for fixed-width vector features, such as sparse one-hot encodings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from propensity.functions.literals import quoted
from propensity.operators.columns import with_sql_columns

_SLOT_NAME = re.compile(r"(?P<vector>.+)\[(?P<slot>\d+)\]")


def vector_widths(df: DataFrame, features: Sequence[str]) -> dict[str, int]:
    """Return the width of each vector column in ``features``, read from its ``pyspark.ml`` metadata."""
    vector_fields = (
        field for field in df.schema if isinstance(field.dataType, VectorUDT)
    )
    widths = {
        v.name: v.metadata.get("ml_attr", {}).get("num_attrs")
        for v in vector_fields
        if v.name in features
    }
    if unsized_cols := [name for name, width in widths.items() if width is None]:
        raise ValueError(
            f"Declare the width of {', '.join(unsized_cols)}, for example with VectorSizeHint"
        )
    return widths


def slot_names(vector_col: str, width: int) -> list[str]:
    return [f"{vector_col}[{slot}]" for slot in range(width)]


def expand_feature_names(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return ``features`` with each vector column replaced by its slot names."""
    slots = {
        name: slot_names(name, width)
        for name, width in vector_widths(df, features).items()
    }
    return [scalar_name for name in features for scalar_name in slots.get(name, [name])]


def with_slots(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract each vector slot listed in ``names`` into its own column, unless it already exists."""
    existing_cols = set(df.columns)
    slot_matches = [
        match
        for name in names
        if name not in existing_cols and (match := _SLOT_NAME.fullmatch(name))
    ]
    array_cols = {
        match["vector"]: f"_array_of_{match['vector']}" for match in slot_matches
    }
    arrays_df = df.withColumns(
        {
            array_col: vector_to_array(quoted(name))
            for name, array_col in array_cols.items()
        }
    )
    slot_exprs = {
        match[0]: f"{quoted(array_cols[match['vector']])}[{match['slot']}]"
        for match in slot_matches
    }
    return with_sql_columns(arrays_df, slot_exprs).drop(*array_cols.values())


def with_feature_vector(
    df: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Assemble ``features`` into one vector column, preserving sparsity. Names may contain dots."""
    if not vector_widths(df, features):
        values_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in features)
        return df.withColumn(output_col, array_to_vector(expr(f"array({values_sql})")))
    input_exprs = {f"_input_{i}": quoted(name) for i, name in enumerate(features)}
    assembler = VectorAssembler(inputCols=list(input_exprs), outputCol=output_col)
    return assembler.transform(with_sql_columns(df, input_exprs)).drop(*input_exprs)
