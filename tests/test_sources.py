from __future__ import annotations

import re
import uuid

import pandas as pd
import pytest

from propensity.operators.columns import MissingColumnsError
from propensity.plans.tables import Tables
from propensity.runtime import create_local_df
from propensity.sources.campaigns import load_campaigns
from propensity.sources.catalog import CONTINUOUS, Catalog
from propensity.sources.csv_files import read_csv, write_report
from tests.support import physical_plan, collect_sorted


def test_catalog_csv_allows_duplicates_wrong_case_and_missing_types(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text(
        "DataType,Feature\ncontinuous,b\ntext,b\nContinuous,a\n,c\ncontinuous,absent\n"
    )
    catalog = Catalog.from_csv(spark, str(path))
    columns = ["a", "b", "c", "unlisted"]
    assert catalog.listings == {"a": 1, "b": 2, "c": 1, "absent": 1}
    assert catalog.listed(columns) == ["a", "b", "c"]
    assert catalog.declared(CONTINUOUS, columns) == ["b"]
    assert catalog.not_declared(CONTINUOUS, columns) == ["a", "c"]


def test_missing_column_error_names_source_and_column(spark):
    sources = {"A": spark.range(1).selectExpr("id", "1 AS age"), "B": spark.range(1)}
    with pytest.raises(
        MissingColumnsError, match="Campaign B lacks the listed columns: age"
    ):
        load_campaigns(sources, Catalog({("age", CONTINUOUS): 1}), "id")


def test_load_campaigns_prunes_to_key_and_catalog_columns(spark, tiny_dir):
    catalog = Catalog({("age", CONTINUOUS): 2, ("row_id", None): 1})
    campaigns_df = load_campaigns(Tables(spark, tiny_dir).campaigns, catalog, "row_id")
    assert campaigns_df.columns == ["campaign", "row_id", "age"]
    assert (
        re.findall("ReadSchema: (.*)", physical_plan(campaigns_df))
        == ["struct<row_id:bigint,age:string>"] * 2
    )


def test_csv_report_round_trips_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        "two\nlines",
        " padded ",
        "back\\slash",
        '\\"',
        "#1",
        "😀",
    ]
    rows = [(i, text, 0.1 + 0.2) for i, text in enumerate(texts)]
    report_df = write_report(
        create_local_df(spark, rows, "id int, t string, x double"), str(tmp_path / "r")
    )
    (csv_path,) = (tmp_path / "r").glob("*.csv")
    assert list(pd.read_csv(csv_path).t) == texts
    assert (
        collect_sorted(read_csv(spark, str(csv_path), report_df.schema))
        == collect_sorted(report_df)
        == rows
    )
