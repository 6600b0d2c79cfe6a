"""Reading source extracts.

An extract folder holds one file per table, ``<extract>.parquet``.  The
typed reader binds columns by position to the table specification and casts
them with ANSI casts, so a value that does not fit its type fails the read
instead of turning into NULL.  Column pruning and filters reach the Parquet
scan because the casts are plain projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ..catalog import LOAD_ORDER, ORDER_UPDATES_EXTRACT, ORDERS, TableSpec, spec


def extract_path(source: str, extract: str) -> str:
    return f"{source.rstrip('/')}/{extract}.parquet"


def declared_schema(extract: str) -> T.StructType | None:
    """The schema an extract is declared with, or None for an unknown extract."""
    if extract == ORDER_UPDATES_EXTRACT:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in ORDERS.columns])
    for t in LOAD_ORDER:
        if t.extract == extract:
            return t.schema
    return None


def read_extract_raw(spark: SparkSession, source: str, extract: str, infer: bool = False) -> DataFrame:
    """An extract as stored, read with its declared schema.

    Columns are matched by name, so a missing column reads as NULL and a
    stored type that cannot be read as the declared one fails the scan.
    Giving the schema spares Spark a job that reads file footers to infer
    it.  ``infer=True`` reads the file's own names and types instead.
    """
    schema = None if infer else declared_schema(extract)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(extract_path(source, extract))


def bind_by_position(df: DataFrame, table: TableSpec) -> DataFrame:
    """Rename and cast the columns of ``df`` to ``table``'s schema, by position.

    Fails when the column count differs.  Casts are ANSI casts: text that is
    no valid number or time raises instead of becoming NULL.
    """
    if len(df.columns) != len(table.columns):
        raise ValueError(
            f"{table.name}: extract has {len(df.columns)} columns, table has {len(table.columns)}"
        )
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, table.schema.fields)]
    )


def read_extract(spark: SparkSession, source: str, table: str | TableSpec) -> DataFrame:
    """The extract of a typed table, bound by position to its declared schema."""
    t = table if isinstance(table, TableSpec) else spec(table)
    return bind_by_position(read_extract_raw(spark, source, t.extract), t)


def read_order_updates(spark: SparkSession, source: str) -> DataFrame:
    """The later all-text orders extract, with the orders column names.

    Columns are bound by position; every value stays text.
    """
    raw = read_extract_raw(spark, source, ORDER_UPDATES_EXTRACT)
    if len(raw.columns) != len(ORDERS.columns):
        raise ValueError("order updates must have the eight orders columns")
    return raw.select(
        *[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(raw.columns, ORDERS.columns)]
    )
