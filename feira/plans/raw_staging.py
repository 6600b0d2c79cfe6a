"""Staging models over the raw all-text tables, one row per raw row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import spec
from ..sources.csv import fitting
from .profiling import column_profile
from .staging import STAGING_MODELS


# Numbers in the typed tables that name a place and are not counted with.
CODES = ("customer_zip_code_prefix", "seller_zip_code_prefix")


def typed_values(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw tables with times and numbers typed; keys, codes and texts stay text.

    Text that does not fit its type fails the read: it never becomes NULL and
    is never rounded.
    """
    out = {}
    for name, df in raw.items():
        table = spec(name)
        out[name] = df.toDF(*table.columns).select(*[
            F.col(f.name) if isinstance(f.dataType, T.StringType) or f.name in (*table.key, *CODES)
            else fitting(f).alias(f.name)
            for f in table.schema.fields
        ])
    return out


def raw_staging_models(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight staging models over the raw tables, by name."""
    tables = typed_values(raw)
    return {name: build(tables) for name, build in STAGING_MODELS.items()}


def model_columns(models: Mapping[str, DataFrame]) -> DataFrame:
    """Type, row count, NULL count and distinct count of every column of the models."""
    types = [(name, f.name, f.dataType.simpleString()) for name, df in models.items() for f in df.schema.fields]
    profile = column_profile(models).withColumnRenamed("table_name", "model_name")
    declared = profile.sparkSession.createDataFrame(types, "model_name string, column_name string, data_type string")
    return declared.join(profile, ["model_name", "column_name"]).select(
        "model_name", "column_name", "data_type", "row_count", "null_count", "distinct_count"
    )
