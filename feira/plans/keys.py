"""Key reports over the raw extracts, before any load.

``key_violations_report`` lists what would make a typed load fail (NULL key
columns and enforced references without parent); ``duplicate_key_report``
lists keys that occur more than once, with how many distinct versions they
have.  Both are aggregates with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import LOAD_ORDER, ORDER_UPDATES_EXTRACT, spec
from ..functions.expressions import is_blank

# Enforced references by extract name: (child column, parent extract, parent column).
EXTRACT_REFERENCES: dict[str, list[tuple[str, str, str]]] = {
    t.extract: [(c, spec(p).extract, spec(p).key[0]) for c, p in t.references.items()] for t in LOAD_ORDER
}
EXTRACT_REFERENCES[ORDER_UPDATES_EXTRACT] = [("customer_id", "customers", "customer_id")]

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("key_value", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def extract_key(name: str) -> tuple[str, ...]:
    """Key columns of an extract; the order updates are keyed by order_id."""
    if name == ORDER_UPDATES_EXTRACT:
        return ("order_id",)
    return spec(name).key


def _missing(name: str, c: str) -> Column:
    """NULL test of a column; blank text counts as NULL in the text order updates."""
    return is_blank(c) if name == ORDER_UPDATES_EXTRACT else F.col(c).isNull()


def key_violations_report(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table, rule, column and offending value, with the number of extract rows."""
    parts: list[DataFrame] = []
    for name, df in extracts.items():
        for k in extract_key(name):
            parts.append(
                df.where(_missing(name, k)).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0).select(
                    F.lit(name).alias("table_name"), F.lit("null_key").alias("rule"), F.lit(k).alias("column_name"),
                    F.lit(None).cast("string").alias("key_value"), "rows",
                )
            )
        for column, parent, parent_column in EXTRACT_REFERENCES.get(name, []):
            if parent not in extracts:
                continue
            keys = extracts[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
            orphans = df.where(~_missing(name, column)).join(keys, on=column, how="left_anti")
            parts.append(
                orphans.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"), F.lit("missing_parent").alias("rule"),
                    F.lit(column).alias("column_name"), F.col(column).cast("string").alias("key_value"), "rows",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Keys occurring in two or more rows: row count and number of distinct whole rows.

    Rows are first counted per key and digest of the whole row (NULL equals
    NULL), then per key, so each shuffle carries keys and digests, never texts.
    """
    parts: list[DataFrame] = []
    for name, df in extracts.items():
        key = list(extract_key(name))
        present = df
        for k in key:
            present = present.where(F.col(k).isNotNull())
        texts = F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
        versions = present.groupBy(*key, F.sha2(F.to_json(texts), 256).alias("digest")).agg(
            F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(*key).agg(
            F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("version_count")
        )
        parts.append(
            per_key.where(F.col("row_count") >= 2).select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                "row_count",
                "version_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
