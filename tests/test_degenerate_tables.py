"""Check that every job handles empty tables and single-row tables whose nullable columns are all null."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from propensity.cli import find_jobs
from tests.awkward_tables import NON_NULL_COLUMNS
from tests.support import TABLES


@pytest.fixture(scope="module", params=[0, 1], ids=["no rows", "one blank row"])
def degenerate_dir(request, tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("degenerate")
    for name in TABLES:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        if "row_id" in table.column_names:
            table = table.slice(0, request.param)
        if name.startswith("campaign"):
            non_null_table = table.select(
                sorted(NON_NULL_COLUMNS.intersection(table.column_names))
            )
            table = pa.Table.from_pylist(non_null_table.to_pylist(), table.schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", find_jobs())
def test_job_succeeds_and_returns_no_nan(spark, degenerate_dir, name):
    result = find_jobs()[name](spark, degenerate_dir).collect()
    assert all(value == value for row in result for value in row)
