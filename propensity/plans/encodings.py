"""Jobs for one-hot and risk (target) encoding of categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.features.categorical import CategoricalEncoder
from propensity.features.one_hot import OneHotEncoder
from propensity.features.risk import (
    BY_POSITIVES,
    CombinedRiskEncoder,
    RiskEncoder,
    encode_out_of_fold,
)
from propensity.functions.draws import key_fold
from propensity.functions.literals import quoted
from propensity.operators.columns import (
    with_sql_columns,
    select_common_columns,
    melt,
    response_counts,
)
from propensity.operators.lookups import Lookup, join_lookups
from propensity.plans.tables import CAMPAIGN_KEYS, KEY, LABEL, Tables
from propensity.runtime import (
    CODEGEN_SETTINGS,
    run_concurrently,
    resolve_output_folder,
    session_settings,
    ensure_min_partitions,
)
from propensity.sources.campaigns import CAMPAIGN
from propensity.sources.csv_files import write_csv
from propensity.sources.parquet_files import write_table

ONE_HOT_FEATURES = ["channel", "segment", "home_status", "occupation"]
MATCHED_FEATURES = ["channel", "home_status", "list_code"]
COMBINED_FEATURES = ["route_id", "offer_code", "creative_code"]
MANY_LEVEL_FEATURES = ["route_id", "list_code", "region_code", "occupation"]
RISK_FEATURES = [
    *MANY_LEVEL_FEATURES,
    "channel",
    "segment",
    "home_status",
    "offer_code",
    "creative_code",
    "education_code",
]


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode four features of the earlier campaign and write the result and its ``legend``.

    Returns the active indicator for each row and feature.
    """
    train_df = Tables(spark, data_dir).earlier
    model = OneHotEncoder(ONE_HOT_FEATURES).fit(train_df)
    output_path = resolve_output_folder(spark, "one_hot_encode", output_dir)
    model.write_encoded(ensure_min_partitions(train_df), f"{output_path}/encoded")
    write_csv(model.legend(), f"{output_path}/legend")
    return model.describe(train_df, [KEY])


def one_hot_matched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode both campaigns and write their shared columns and the ``legend``.

    Returns the active indicator, if any, for each row and feature.
    """
    tables = Tables(spark, data_dir)
    model = OneHotEncoder(MATCHED_FEATURES).fit_shared(tables.earlier, tables.later)
    output_path = resolve_output_folder(spark, "one_hot_matched", output_dir)

    def write_campaign(campaign: str, df: DataFrame) -> None:
        model.write_encoded(
            ensure_min_partitions(df), f"{output_path}/encoded/{CAMPAIGN}={campaign}"
        )

    earlier_df, later_df = select_common_columns(tables.earlier, tables.later)
    run_concurrently(
        spark,
        [
            lambda: write_campaign("A", earlier_df),
            lambda: write_campaign("B", later_df),
        ],
    )
    write_csv(model.legend(), f"{output_path}/legend")
    return model.describe(tables.stacked, CAMPAIGN_KEYS)


def route_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-route row and positive counts from the earlier campaign onto the later one."""
    tables = Tables(spark, data_dir)
    route_lookup = Lookup.of(
        response_counts(tables.earlier, ["route_id"], LABEL), ["route_id"]
    )
    return join_lookups(tables.later.select(KEY, "route_id"), route_lookup).selectExpr(
        KEY,
        "route_id",
        "nvl(row_count, 0) AS train_rows",
        "nvl(positives, 0) AS train_positives",
    )


def _risk_aliases(features: Sequence[str]) -> list[str]:
    return [f"{name} AS {name}_risk" for name in features]


def risk_encode(
    spark: SparkSession, data_dir: str, smoothing: float | str = 0.0
) -> DataFrame:
    """Encode the later campaign's categories as their response rates in the earlier campaign."""
    tables = Tables(spark, data_dir)
    model = RiskEncoder(RISK_FEATURES, LABEL, smoothing).fit(tables.earlier)
    encoded_df = model.transform(tables.later.select(KEY, *RISK_FEATURES))
    return encoded_df.selectExpr(KEY, *_risk_aliases(RISK_FEATURES))


def risk_encode_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-encode with smoothing towards the global rate, which is also used for unseen categories."""
    return risk_encode(spark, data_dir, BY_POSITIVES)


def combined_risk_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both campaigns with route, offer and creative replaced by one ``combined_risk`` column.

    The earlier campaign is encoded with its own labels, so target leakage inflates any KS measured on it.
    """
    tables = Tables(spark, data_dir)
    model = CombinedRiskEncoder(COMBINED_FEATURES, LABEL, "combined_risk").fit(
        tables.earlier
    )
    output_path = resolve_output_folder(spark, "combined_risk_encode", output_dir)
    # One concurrent writer per campaign avoids sorting the wide rows by the partition column.
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(len(tables.campaigns) + 1)
    }
    with session_settings(spark, CODEGEN_SETTINGS | writer_settings):
        encoded_df = write_table(
            model.transform_scan(tables.stacked), f"{output_path}/encoded", [CAMPAIGN]
        )
    return encoded_df.select(*CAMPAIGN_KEYS, "combined_risk")


def out_of_fold_risk_encode(
    spark: SparkSession, data_dir: str, num_folds: int = 5
) -> DataFrame:
    """Risk-encode each fold of the earlier campaign using response rates from the other folds."""
    train_df = Tables(spark, data_dir).earlier.select(KEY, *MANY_LEVEL_FEATURES, LABEL)
    folds_df = with_sql_columns(train_df, {"fold": key_fold(KEY, num_folds)})
    encoded_df = encode_out_of_fold(folds_df, MANY_LEVEL_FEATURES, LABEL, "fold")
    return encoded_df.selectExpr(KEY, "fold", *_risk_aliases(MANY_LEVEL_FEATURES))


def encode_by_level_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the later campaign by cardinality: risk encoding for ten or more levels, else one-hot."""
    tables = Tables(spark, data_dir)
    features = tables.categorical(tables.earlier)
    model = CategoricalEncoder(features, LABEL).fit(tables.earlier)
    encoded_df = model.one_hot.slots(model.risk.transform(tables.later))
    melted_df = melt(
        encoded_df, {name: quoted(name) for name in features}, "double", [KEY]
    )
    return melted_df.withColumn(
        "is_risk", col("feature").isin(model.risk.features)
    ).selectExpr(
        KEY,
        "feature",
        "IF(is_risk, 'risk', 'one_hot') AS encoding",
        "IF(is_risk, NULL, int(value)) AS slot",
        "IF(is_risk, value, double(value IS NOT NULL)) AS encoded",
    )
