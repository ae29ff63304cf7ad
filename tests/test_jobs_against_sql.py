"""Validate jobs that have reference SQL, covering the default and large-data code paths and dirty input."""

from __future__ import annotations

import importlib
import importlib.util
import pkgutil
import re

import pytest

from propensity import plans
from propensity.cli import find_jobs
from tests.support import assert_matches_sql, physical_plan


def _collect_sql_cases():
    for name, job in find_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module):
            if sql := getattr(importlib.import_module(sql_module), name.upper(), None):
                yield pytest.param(job, sql, id=name)


SQL_CASES = list(_collect_sql_cases())


def test_every_sql_statement_has_a_test_case():
    modules = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name.endswith("_sql")
    ]
    statements = {
        value
        for module in modules
        for value in vars(
            importlib.import_module(f"{plans.__name__}.{module}")
        ).values()
        if isinstance(value, str) and value.lstrip().startswith(("SELECT", "WITH"))
    }
    assert statements == {case.values[1] for case in SQL_CASES}


@pytest.mark.parametrize(("job", "sql"), SQL_CASES)
def test_job_matches_sql_on_sample_data(spark, data_dir, job, sql):
    result_df = job(spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|EvalPython", physical_plan(result_df))
    assert_matches_sql(result_df, sql, data_dir)


@pytest.mark.usefixtures("large_data_routes")
@pytest.mark.parametrize(("job", "sql"), SQL_CASES)
def test_large_data_path_matches_sql_on_dirty_data(spark, awkward_dir, job, sql):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
