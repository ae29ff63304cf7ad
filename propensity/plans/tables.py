"""Input tables for the jobs, and their key, label and feature columns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.functions.values import as_number
from propensity.models.samples import Sample
from propensity.operators.columns import union_with_source
from propensity.sources.campaigns import CAMPAIGN
from propensity.sources.catalog import CATEGORICAL, CONTINUOUS, Catalog
from propensity.streaming.queries import read_parquet_stream

KEY = "row_id"
LABEL = "response_application"
CAMPAIGN_KEYS = [CAMPAIGN, KEY]

_MAX_FILTER_SIZE = 1000

SPEND = [f"spend_{number}" for number in range(1, 9)]

# Continuous campaign columns, for jobs whose output schema must not depend on the catalog.
CONTINUOUS_FEATURES = [
    "age",
    "income",
    "tenure_months",
    "home_value",
    "household_size",
    "legacy_rating",
    "balance_copy",
    "balance",
    "credit_limit",
    "credit_limit_old",
    "utilization",
    "distance_km",
    "postage",
    "contact_count",
    *SPEND,
    "prior_mailings",
    "months_inactive",
]


@dataclass(frozen=True)
class Tables:
    """Lazily loaded Parquet tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def arrivals(self, name: str, inbox: str | None = None) -> DataFrame:
        """Stream files from ``inbox``, or by default from the table itself, using the table's schema."""
        # The braces make the path a glob pattern, so Spark also accepts a single-file table.
        table_glob = f"{self.folder.rstrip('/')}/{{{name}.parquet}}"
        return read_parquet_stream(
            self.spark, inbox or table_glob, self.read(name).schema
        )

    @cached_property
    def earlier(self) -> DataFrame:
        """Campaign A, the earlier campaign, used for all fitting."""
        return self.read("campaign_a")

    @cached_property
    def later(self) -> DataFrame:
        """Campaign B, the later campaign, to which the fitted models are applied."""
        return self.read("campaign_b")

    @property
    def campaigns(self) -> dict[str, DataFrame]:
        return {"A": self.earlier, "B": self.later}

    @cached_property
    def stacked(self) -> DataFrame:
        """The union of both campaigns, with all raw rows and columns."""
        return union_with_source(self.campaigns, CAMPAIGN)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_table(self.read("feature_catalog"))

    def continuous(self, df: DataFrame) -> list[str]:
        return self.catalog.declared(CONTINUOUS, df.columns)

    def categorical(self, df: DataFrame) -> list[str]:
        return self.catalog.declared(CATEGORICAL, df.columns)

    @cached_property
    def dev(self) -> Sample:
        """The numeric training sample."""
        return Sample.of(self.read("model_dev"), LABEL, [KEY])

    @cached_property
    def val(self) -> DataFrame:
        """The held-out validation sample."""
        return self.read("model_val")

    @cached_property
    def models(self) -> DataFrame:
        """Metadata for the externally trained models whose scores are in ``deliveries``."""
        return self.read("candidate_models")

    def of_standing(self, scores_df: DataFrame, standing: str) -> DataFrame:
        """Filter scores to the models with the given ``standing``, such as 'champion'.

        Uses a pushed-down IN filter for a short list of models, and a semi join otherwise.
        """
        models_df = self.models.where(col("standing") == standing).select("model_id")
        model_ids = [row.model_id for row in models_df.take(_MAX_FILTER_SIZE + 1)]
        if len(model_ids) > _MAX_FILTER_SIZE:
            return scores_df.join(models_df, "model_id", "semi")
        return scores_df.where(col("model_id").isin(model_ids))

    @cached_property
    def deliveries(self) -> DataFrame:
        """All candidate score rows, with ``score`` null unless the prediction is finite."""
        df = self.read("candidate_scores")
        score_expr = f"{as_number(df.schema['prediction'])} AS score"
        return df.selectExpr("model_id", CAMPAIGN, KEY, score_expr, "scored_at")

    @property
    def scores(self) -> DataFrame:
        return self.deliveries.where("score IS NOT NULL")

    def labels(self, *columns: str) -> DataFrame:
        """Return the keys, ``label`` and any extra ``columns`` from both campaigns."""
        exprs = [KEY, f"{LABEL} AS label", *columns]
        return union_with_source(
            {name: df.selectExpr(*exprs) for name, df in self.campaigns.items()},
            CAMPAIGN,
        )

    def labelled_scores(self, *columns: str) -> DataFrame:
        """Inner join finite scores to the campaign labels and ``columns``, keeping duplicates."""
        return self.scores.join(self.labels(*columns), CAMPAIGN_KEYS)
