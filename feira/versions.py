"""Stored versions of a warehouse's tables.

The rows of a table lie in a base folder and, newest last, in a change folder for
each later load.  A change folder holds whole rows, one per key, that replace or join
the earlier ones.  Readers take the last row of each key: the changes are reduced
first and the base is read past their keys, so the base is not shuffled as long as
the changes are few.

A version names these folders.  A new version is recorded in one file, for several
tables at once if need be, so either all of them change or none does.  Folders that
no record names, such as those of an interrupted load, do not count.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = (
    "table_name string, columns string, base string, changes array<string>, row_count bigint, "
    "compacted boolean, recorded_at bigint"
)


@dataclass(frozen=True)
class TableVersion:
    """Where the rows of a table lie: ``columns`` is its column list as DDL, ``row_count`` what readers see."""

    table_name: str
    columns: str
    base: str
    changes: Sequence[str]
    row_count: int
    compacted: bool = False
    recorded_at: int = 0

    @property
    def folders(self) -> list[str]:
        return [self.base, *self.changes]

    def with_changes(self, folder: str, new_rows: int) -> TableVersion:
        return replace(self, changes=[*self.changes, folder], row_count=self.row_count + new_rows, compacted=False)


def record(spark: SparkSession, log: str, versions: Iterable[TableVersion]) -> list[TableVersion]:
    """Record new versions of some tables, together, in a single file; returns them with their time."""
    now = time.time_ns()
    stamped = [replace(v, recorded_at=now) for v in versions]
    spark.createDataFrame([astuple(v) for v in stamped], RECORDS).coalesce(1).write.mode("append").parquet(log)
    return stamped


def recorded(spark: SparkSession, log: str, columns: str = RECORDS) -> DataFrame | None:
    """All records of a log, or None where nothing was recorded yet."""
    try:
        return spark.read.schema(columns).parquet(log)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest(spark: SparkSession, log: str, before: int | None = None) -> dict[str, TableVersion]:
    """The last recorded version of every table, or the last one ``before`` a time."""
    records = recorded(spark, log)
    if records is None:
        return {}
    if before is not None:
        records = records.where(F.col("recorded_at") < before)
    last = records.groupBy("table_name").agg(F.max_by(F.struct(*records.columns), "recorded_at").alias("v"))
    return {r["table_name"]: TableVersion(**r["v"].asDict()) for r in last.collect()}  # one row per table


def view_text(parts: Sequence[str], columns: Sequence[str], key: Sequence[str]) -> str:
    """The query that reads a table from its ``parts``: catalogue names of its base and changes."""
    listed = ", ".join(f"`{c}`" for c in columns)
    if len(parts) == 1:
        return f"SELECT {listed} FROM {parts[0]}"
    keys = ", ".join(f"`{c}`" for c in key)
    values = [c for c in columns if c not in key]
    if len(parts) == 2:  # keys are unique within one load
        changed = f"SELECT {listed} FROM {parts[1]}"
    else:
        loads = " UNION ALL ".join(f"SELECT {listed}, {i} AS load FROM {p}" for i, p in enumerate(parts[1:]))
        row = f"max_by(struct({', '.join(f'`{c}`' for c in values)}), load) AS last"
        picked = ", ".join(f"`{c}`" if c in key else f"last.`{c}` AS `{c}`" for c in columns)
        changed = f"SELECT {picked} FROM (SELECT {keys}, {row} FROM ({loads}) GROUP BY {keys})"
    same = " AND ".join(f"b.`{c}` = c.`{c}`" for c in key)
    return (f"WITH changed AS ({changed}) "
            f"SELECT {listed} FROM {parts[0]} b LEFT ANTI JOIN changed c ON {same} UNION ALL SELECT {listed} FROM changed")
