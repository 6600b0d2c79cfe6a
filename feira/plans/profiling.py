"""Profiles of the raw extracts: column statistics and city spellings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import normal_city


def column_profile(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Row, NULL and distinct counts and text lengths for every column of every extract.

    Every row is unpivoted into (table, column, value) cells and the cells are
    counted per distinct value with a partial aggregate, then per column: two
    shuffles for all tables together.  Long values travel as digests.  Casting to
    text keeps values distinct (one text form per value of a type).  Lengths are
    NULL for non-text columns.  Columns of an empty extract have zero counts.
    """
    cells, names = None, []
    for table, df in extracts.items():
        entries = []
        for f in df.schema.fields:
            names.append((table, f.name))
            v = F.col(f"`{f.name}`").cast("string")
            entries.append(F.struct(
                F.lit(f.name).alias("column_name"),
                F.when(F.length(v) > 64, F.sha2(v, 256)).otherwise(v).alias("v"),
                F.when(F.lit(isinstance(f.dataType, T.StringType)), F.length(v)).alias("length"),
            ))
        part = df.select(F.lit(table).alias("table_name"), F.explode(F.array(*entries)).alias("e")).select(
            "table_name", "e.column_name", "e.v", "e.length"
        )
        cells = part if cells is None else cells.unionByName(part)
    if cells is None:
        raise ValueError("no extracts to profile")
    per_value = cells.groupBy("table_name", "column_name", "v", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
        F.count("v").alias("values"),
        F.min("length").cast("int").alias("min_length"),
        F.max("length").cast("int").alias("max_length"),
    )
    columns = cells.sparkSession.createDataFrame(names, "table_name string, column_name string")
    return columns.join(counts, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("n", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("null_count"),
        F.coalesce("values", F.lit(0)).cast("long").alias("distinct_count"),
        "min_length",
        "max_length",
    )


def city_name_variants(customers_extract: DataFrame, sellers_extract: DataFrame) -> DataFrame:
    """Spellings of customer and seller city names grouped under one normal form.

    Rows are first counted per exact spelling (a partial aggregate); only
    the distinct spellings go through the normalising UDF.
    """
    cities = customers_extract.select(F.col("customer_city").alias("variant"), F.lit(1).alias("c"),
                                      F.lit(0).alias("s")).unionByName(
        sellers_extract.select(F.col("seller_city").alias("variant"), F.lit(0).alias("c"), F.lit(1).alias("s"))
    )
    counted = (
        cities.where(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.sum("c").cast("long").alias("qty_customer_rows"), F.sum("s").cast("long").alias("qty_seller_rows"))
    )
    return counted.select(normal_city("variant").alias("normal_city"), "variant", "qty_customer_rows",
                          "qty_seller_rows")
