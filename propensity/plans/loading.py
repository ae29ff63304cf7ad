"""Jobs that ingest raw campaigns and validate them against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.operators.columns import (
    with_sql_columns,
    parse_numeric_columns,
    select_columns,
    union_with_source,
    aggregate_by,
)
from propensity.operators.lookups import broadcast_join
from propensity.operators.profiling import find_unparseable_values
from propensity.plans.tables import CAMPAIGN_KEYS, KEY, Tables
from propensity.runtime import create_local_df, resolve_output_folder
from propensity.sources import campaigns
from propensity.sources.campaigns import CAMPAIGN
from propensity.sources.catalog import CONTINUOUS, Catalog
from propensity.sources.parquet_files import write_table
from propensity.stores.versioned import TableStore


def load_campaigns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_csv: str | None = None,
) -> DataFrame:
    """Publish the catalog columns of both campaigns as one table, converting blanks to nulls.

    Rerunning with the same output directory overwrites the table atomically. The catalog is read from
    ``catalog_csv`` if provided, otherwise from ``data_dir``.
    """
    tables = Tables(spark, data_dir)
    catalog = Catalog.from_csv(spark, catalog_csv) if catalog_csv else tables.catalog
    store = TableStore(
        spark, resolve_output_folder(spark, "load_campaigns", output_dir)
    )
    with store.batch() as batch:
        batch.replace(
            "campaigns", campaigns.load_campaigns(tables.campaigns, catalog, KEY)
        )
    return store.read("campaigns")


def coerce_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast both campaigns' continuous columns to double, converting non-numeric values to null."""
    tables = Tables(spark, data_dir)
    features = tables.continuous(tables.stacked)
    return parse_numeric_columns(
        select_columns(tables.stacked, [*CAMPAIGN_KEYS, *features]), features
    )


def catalog_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each campaign's columns against the catalog and count unparseable values.

    Unparseable values are written to ``quarantine`` with their campaign, key and column.
    """
    tables = Tables(spark, data_dir)
    unparseable_by_campaign = {
        campaign: find_unparseable_values(df, tables.continuous(df), [KEY])
        for campaign, df in tables.campaigns.items()
    }
    output_path = resolve_output_folder(spark, "catalog_validation", output_dir)
    quarantine_df = write_table(
        union_with_source(unparseable_by_campaign, CAMPAIGN),
        f"{output_path}/quarantine",
    )
    counts_df = aggregate_by(
        quarantine_df, [CAMPAIGN, "feature"], unparsed_count="count(*)"
    )

    catalog_counts = tables.catalog.listings
    continuous_features = set(tables.catalog.declared(CONTINUOUS, catalog_counts))
    features_df = create_local_df(
        spark,
        [
            (
                campaign,
                name,
                catalog_counts[name],
                name in df.columns,
                name in continuous_features,
            )
            for campaign, df in tables.campaigns.items()
            for name in dict.fromkeys([*df.columns, *catalog_counts])
        ],
        "campaign string, feature string, catalog_rows long, in_table boolean, is_continuous boolean",
    )
    report_df = broadcast_join(features_df, counts_df, [CAMPAIGN, "feature"], "left")
    unparsed_count_expr = "IF(in_table AND is_continuous, nvl(unparsed_count, 0), NULL)"
    return with_sql_columns(report_df, {"unparsed_count": unparsed_count_expr})
