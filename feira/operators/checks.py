"""Data-quality checks: each returns its violations, and passes when there are none.

``check_report`` turns a list of declared checks into one DataFrame with a
row per check.  A relation's NULL checks and its first uniqueness check share
one pass: rows are counted per value, and those counts are added up.  The other
checks are one aggregate each, and Spark runs all of them as one job.  Only
counts leave the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value that occurs more than once, with its count."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL value matches no parent value."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, on=column, how="left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value outside ``values``, with its count."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).count()


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is not_null, unique, relationships or accepted_values."""

    relation: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None
    values: tuple = ()


REPORT_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def _row(relation: str, column: str, kind: str, failures) -> DataFrame:
    return failures.select(
        F.lit(relation).alias("relation"),
        F.lit(column).alias("column_name"),
        F.lit(kind).alias("check_name"),
        F.col("failures").cast("long").alias("failures"),
    )


def _shared_pass(relation: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The report rows of NULL checks and at most one uniqueness check, from one scan of ``df``."""
    unique = next((c for c in checks if c.kind == "unique"), None)
    nulls = {f"n{i}": F.count_if(F.col(c.column).isNull()) for i, c in enumerate(checks) if c.kind == "not_null"}
    if unique is None:
        counts = df.agg(*[n.alias(name) for name, n in nulls.items()])
    else:
        per_value = df.groupBy(F.col(unique.column).alias("value")).agg(
            F.count(F.lit(1)).alias("rows"), *[n.alias(name) for name, n in nulls.items()]
        )
        repeated = F.count_if(F.col("value").isNotNull() & (F.col("rows") > 1)).alias(f"n{checks.index(unique)}")
        counts = per_value.agg(repeated, *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in nulls])
    rows = F.array(*[
        F.struct(
            F.lit(relation).alias("relation"),
            F.lit(c.column).alias("column_name"),
            F.lit(c.kind).alias("check_name"),
            F.col(f"n{i}").cast("long").alias("failures"),
        )
        for i, c in enumerate(checks)
    ])
    return counts.select(F.inline(rows))


def check_report(relations: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``relations``; one row per check.

    failures counts NULL rows for not_null, repeated distinct values for
    unique, orphan child rows for relationships and distinct values outside
    the list for accepted_values.  passed is failures = 0.
    """
    shared: dict[str, list[Check]] = {}
    single: list[Check] = []
    for c in checks:
        group = shared.setdefault(c.relation, [])
        if c.kind == "not_null" or (c.kind == "unique" and all(g.kind != "unique" for g in group)):
            group.append(c)
        else:
            single.append(c)
    parts = [_shared_pass(relation, relations[relation], cs) for relation, cs in shared.items() if cs]
    for c in single:
        df = relations[c.relation]
        if c.kind == "unique":
            failures = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
        elif c.kind == "relationships":
            failures = check_relationships(
                df, c.column, relations[c.parent], c.parent_column or c.column
            ).agg(F.count(F.lit(1)).alias("failures"))
        elif c.kind == "accepted_values":
            failures = check_accepted_values(df, c.column, c.values).agg(F.count(F.lit(1)).alias("failures"))
        else:
            raise ValueError(f"unknown check {c.kind}")
        parts.append(_row(c.relation, c.column, c.kind, failures))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
