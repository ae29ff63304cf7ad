"""Load raw campaign extracts into a single table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from propensity.operators.columns import (
    blanks_to_nulls,
    select_columns,
    validate_required_columns,
    union_with_source,
)
from propensity.sources.catalog import Catalog

CAMPAIGN = "campaign"


def load_campaigns(
    sources: Mapping[str, DataFrame], catalog: Catalog, key: str
) -> DataFrame:
    """Union the key and catalog columns of all sources, converting blanks to nulls.

    Columns are matched by name and ordered as in the first source. Keys need only be unique within
    a source, because the ``campaign`` column identifies the source. Spark prunes unused columns
    from both file and database scans.
    """
    for name, df in sources.items():
        validate_required_columns(df, [key, *catalog.listings], f"Campaign {name}")
    columns = [key, *catalog.listed(next(iter(sources.values())).columns)]
    cleaned_sources = {
        name: blanks_to_nulls(select_columns(df, columns))
        for name, df in sources.items()
    }
    return union_with_source(cleaned_sources, CAMPAIGN)
