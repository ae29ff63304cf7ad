"""Jobs that flag, impute, scale and apply PCA to continuous features, and assemble model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.features.components import WhitenedPca
from propensity.features.flags import MissingFlagger, SpecialValueFlagger
from propensity.features.preparation import Preparation
from propensity.features.scaling import MedianImputer, RangeScaler, Standardizer
from propensity.functions.literals import quoted
from propensity.operators.columns import (
    melt,
    select_columns,
    separate_label,
    union_with_source,
    aggregate_by,
)
from propensity.operators.lookups import broadcast_join
from propensity.operators.sampling import SAMPLE
from propensity.plans.tables import (
    CAMPAIGN_KEYS,
    KEY,
    LABEL,
    CONTINUOUS_FEATURES,
    SPEND,
    Tables,
)
from propensity.runtime import create_local_df, resolve_output_folder
from propensity.sources.campaigns import CAMPAIGN
from propensity.sources.csv_files import write_report
from propensity.sources.parquet_files import write_table

MIXED_UNIT_FEATURES = ["credit_limit", "months_inactive", *SPEND]


def _melt_with_metadata(
    wide_df: DataFrame, keys: list[str], metadata: dict[str, tuple], schema: str
) -> DataFrame:
    """Unpivot to the keys, each column's ``metadata`` fields (defined by ``schema``) and ``value``."""
    long_df = melt(wide_df, {name: quoted(name) for name in metadata}, "double", keys)
    records = [(name, *fields) for name, fields in metadata.items()]
    metadata_df = create_local_df(
        wide_df.sparkSession, records, f"_column string, {schema}"
    )
    joined_df = broadcast_join(
        long_df.withColumnRenamed("feature", "_column"), metadata_df, "_column"
    )
    return joined_df.select(*keys, *metadata_df.columns[1:], "value")


def missing_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the later campaign with a flag for each catalog column that has missing values."""
    tables = Tables(spark, data_dir)
    model = MissingFlagger(tables.catalog.listed(tables.later.columns)).fit(
        tables.later
    )
    folder = resolve_output_folder(spark, "missing_flags", output_dir)
    flagged_df = write_table(model.transform(tables.later), f"{folder}/flagged")
    long_df = melt(
        flagged_df, {flag: quoted(flag) for flag in model.flags}, "int", [KEY]
    )
    return long_df.toDF(KEY, "flag_name", "is_set")


def special_value_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the later campaign with a flag for each value over-represented in the earlier one.

    The ``added_columns`` report lists the flag columns.
    """
    tables = Tables(spark, data_dir)
    model = SpecialValueFlagger(tables.continuous(tables.earlier)).fit(tables.earlier)
    folder = resolve_output_folder(spark, "special_value_flags", output_dir)
    flagged_df = write_table(model.transform(tables.later), f"{folder}/flagged")
    schema = "feature string, special_value double"
    flag_records = [(name, *fields) for name, fields in model.flags.items()]
    write_report(
        create_local_df(spark, flag_records, f"flag_name string, {schema}"),
        f"{folder}/added_columns",
    )
    long_df = _melt_with_metadata(flagged_df, [KEY], model.flags, schema)
    return long_df.selectExpr(KEY, "feature", "special_value", "int(value) AS is_set")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the later campaign's missing numeric values with the earlier campaign's exact medians."""
    tables = Tables(spark, data_dir)
    return (
        MedianImputer(CONTINUOUS_FEATURES)
        .fit(tables.earlier)
        .transform(tables.later.select(KEY, *CONTINUOUS_FEATURES))
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the later campaign with the earlier one's means and standard deviations."""
    tables = Tables(spark, data_dir)
    return (
        Standardizer(CONTINUOUS_FEATURES)
        .fit(tables.earlier)
        .transform(tables.later.select(KEY, *CONTINUOUS_FEATURES))
    )


def impute_and_standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute with the earlier campaign's medians, then standardise with its pre-imputation moments.

    The fitted model is saved as ``scaler``. Use ``ScaleModel.load`` to apply it to other samples.
    """
    tables = Tables(spark, data_dir)
    model = Standardizer(CONTINUOUS_FEATURES, fill_missing=True).fit(tables.earlier)
    model.save(
        f"{resolve_output_folder(spark, 'impute_and_standardize', output_dir)}/scaler"
    )
    return model.transform(tables.later.select(KEY, *CONTINUOUS_FEATURES))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each continuous feature of the earlier campaign to the range 0 to 1."""
    df = Tables(spark, data_dir).earlier.select(KEY, *CONTINUOUS_FEATURES)
    return RangeScaler(CONTINUOUS_FEATURES).fit(df).transform(df)


def whitened_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both campaigns with the spending indexes replaced by their whitened principal components."""
    tables = Tables(spark, data_dir)
    model = WhitenedPca(SPEND, "spend").fit(tables.earlier)
    folder = resolve_output_folder(spark, "whitened_pca", output_dir)
    written_df = write_table(
        model.transform(tables.stacked), f"{folder}/campaigns", [CAMPAIGN]
    )
    component_metadata = {name: (index,) for index, name in enumerate(model.outputs)}
    long_df = _melt_with_metadata(
        written_df, CAMPAIGN_KEYS, component_metadata, "component_no int"
    )
    return long_df.withColumnRenamed("value", "component_value")


def scaled_whitened_pca(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Standardise features with mixed units and reduce them to whitened principal components."""
    tables = Tables(spark, data_dir)
    estimator = WhitenedPca(
        MIXED_UNIT_FEATURES, "component", components, standardize=True
    )
    df = tables.stacked.select(*CAMPAIGN_KEYS, *MIXED_UNIT_FEATURES)
    reduced_df = estimator.fit(tables.earlier).transform(df)
    return reduced_df.toDF(*(name.replace("@", "_") for name in reduced_df.columns))


def prepare_model_input(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the later campaign into non-null numeric features, fitting only on the earlier one.

    Saves the ``preparation`` model and writes the wide ``model_input``. Returns the features in long format.
    """
    tables = Tables(spark, data_dir)
    features_df = tables.earlier.drop(KEY, LABEL)
    estimator = Preparation(
        tables.continuous(features_df), tables.categorical(features_df), LABEL
    )
    model = estimator.fit(tables.earlier)
    folder = resolve_output_folder(spark, "prepare_model_input", output_dir)
    model.save(f"{folder}/preparation")
    prepared_df = select_columns(
        model.transform(tables.later), [KEY, *model.outputs, LABEL]
    )
    written_df = write_table(prepared_df, f"{folder}/model_input")
    long_df = _melt_with_metadata(
        written_df, [KEY], model.outputs, "feature string, derivation string"
    )
    return long_df.withColumnRenamed("value", "derived_value")


def drop_duplicate_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop dev's duplicate features from both model samples, and write features and labels separately.

    Returns the row count and non-zero count of every written feature, per sample.
    """
    tables = Tables(spark, data_dir)
    unique_features = tables.dev.without_duplicate_features().features
    samples = {"dev": tables.dev.rows, "val": tables.val}
    df = select_columns(
        union_with_source(samples, SAMPLE), [SAMPLE, KEY, *unique_features, LABEL]
    )
    features_df, labels_df = separate_label(df, [SAMPLE, KEY], LABEL)
    folder = resolve_output_folder(spark, "drop_duplicate_columns", output_dir)
    written_df = write_table(features_df, f"{folder}/features", [SAMPLE])
    write_table(labels_df, f"{folder}/labels", [SAMPLE])

    long_df = melt(
        written_df,
        {name: f"{quoted(name)} != 0" for name in unique_features},
        "boolean",
        [SAMPLE],
    )
    counts_df = aggregate_by(
        long_df,
        [SAMPLE, "feature"],
        row_count="count(*)",
        nonzero_count="count_if(value)",
    )
    positions = [
        (sample, name, index)
        for sample in samples
        for index, name in enumerate(unique_features)
    ]
    report_df = create_local_df(
        spark, positions, f"{SAMPLE} string, feature string, feature_no int"
    )
    return broadcast_join(report_df, counts_df, [SAMPLE, "feature"], "left").fillna(0)
