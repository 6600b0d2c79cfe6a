"""Relational databases as a sink and a source, through Spark's JDBC data source.

Writing replaces the rows of the target table; reading splits the table into
``slices`` parallel queries on an integer slice expression, so that every
row is read by exactly one task.  A database reachable from every worker is
needed; the URL, table and connection properties are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                keep_definition: bool = True) -> None:
    """Replace the rows of database table ``table`` with ``df``.

    With ``keep_definition`` an existing table is truncated rather than
    dropped, so a primary key declared on it in the database stays.
    """
    writer = df.write.mode("overwrite").option("truncate", "true" if keep_definition else "false")
    writer.jdbc(url=url, table=table, properties=properties or {})


def read_table_in_slices(spark: SparkSession, url: str, table: str, slice_expression: str, slices: int,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` with ``slices`` parallel range queries on an integer expression.

    ``slice_expression`` must give every row an integer in ``[0, slices)``,
    for example a modulus of a hash of the key in the database's dialect;
    the slices are then disjoint and together cover the table.
    """
    query = f"(SELECT t.*, {slice_expression} AS slice__ FROM {table} t) sliced"
    df = spark.read.jdbc(url=url, table=query, column="slice__", lowerBound=0, upperBound=slices,
                         numPartitions=slices, properties=properties or {})
    return df.drop("slice__")
