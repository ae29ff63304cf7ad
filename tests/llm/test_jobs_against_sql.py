from __future__ import annotations

import duckdb
import pytest

from propensity.llm import jobs, jobs_sql
from tests.llm.support import sort_records
from tests.support import collect_sorted


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.source_mix, jobs_sql.DOCUMENT_AND_SOURCE_SIZES),
        (jobs.url_verdicts, jobs_sql.URL_PARTS_AND_RULES),
    ],
    ids=["near duplicates", "source sizes", "url rules"],
)
def test_job_matches_reference_sql_on_shared_columns(spark, data_dir, job, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = conn.sql(sql)
        assert collect_sorted(job(spark, data_dir), *expected.columns) == sort_records(
            expected.fetchall()
        )
