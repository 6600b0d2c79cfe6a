"""Typed tables as a load leaves them.

``prepare_batch`` applies the per-column storage rules of a typed table to a
batch (two-character state columns); ``loaded_tables`` gives every typed
table as a first load of an extract folder leaves it: the extract bound to
its schema and reduced to one row per key.  The reports read these, so they
run straight from the extracts without a published warehouse; the
``Warehouse`` class offers the same mapping over its published tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import LOAD_ORDER, TableSpec, spec
from ..operators.keyed import greatest_per_key
from ..sources.extracts import read_extract


def fixed_width_value(c: str, width: int) -> Column:
    """A fixed-width text value with the spaces beyond its width dropped."""
    x = F.col(c)
    fits = (F.length(x) > width) & (F.length(F.rtrim(x)) <= width)
    return F.when(fits, F.substring(x, 1, width)).otherwise(x)


def fixed_width_violation(c: str, width: int) -> Column:
    """True when a value is longer than ``width`` even after dropping trailing spaces."""
    return F.coalesce(F.length(F.rtrim(F.col(c))) > width, F.lit(False))


def prepare_batch(df: DataFrame, table: TableSpec) -> DataFrame:
    """Apply the storage rules of ``table`` to a typed batch."""
    if not table.fixed_width:
        return df
    return df.withColumns({c: fixed_width_value(c, w) for c, w in table.fixed_width.items()})


def batch_violation(table: TableSpec) -> Column:
    """True for a batch row that stores badly (an over-long fixed-width value)."""
    cond = F.lit(False)
    for c, w in table.fixed_width.items():
        cond = cond | fixed_width_violation(c, w)
    return cond


class LoadedTables(Mapping[str, DataFrame]):
    """Typed tables as a first load of an extract folder leaves them.

    Each table is read lazily, bound to its schema, given its storage rules
    and reduced to one row per key.  Enforced references hold in a folder
    that loads cleanly, so no parent filter is applied here.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        t = spec(name)
        if t.name not in self._cache:
            batch = prepare_batch(read_extract(self.spark, self.source, t), t)
            self._cache[t.name] = greatest_per_key(batch, t.key)
        return self._cache[t.name]

    def __iter__(self):
        return iter(t.name for t in LOAD_ORDER)

    def __len__(self) -> int:
        return len(LOAD_ORDER)


def loaded_tables(spark: SparkSession, source: str) -> LoadedTables:
    return LoadedTables(spark, source)


def _fixed_width_sql(c: str, width: int) -> str:
    return (f"CASE WHEN length({c}) > {width} AND length(rtrim({c})) <= {width} "
            f"THEN substr({c}, 1, {width}) ELSE {c} END AS {c}")


def loaded_table_sql(name: str) -> str:
    """SQL (DuckDB dialect) for a typed table as a first load leaves it.

    It reads the extract view of the same name and keeps per key the row
    greatest by the non-key columns, NULL lowest: the definition the
    reduction above implements, stated independently for tests.
    """
    t = spec(name)
    cols = ", ".join(_fixed_width_sql(c, t.fixed_width[c]) if c in t.fixed_width else c for c in t.columns)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in t.value_columns)
    keys = ", ".join(t.key)
    return (f"SELECT * FROM (SELECT {cols} FROM {t.extract}) "
            f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1")


def loaded_tables_sql() -> str:
    """A ``WITH`` clause defining ``t_<table>`` for every typed table as loaded."""
    return "WITH " + ",\n".join(f"t_{t.name} AS ({loaded_table_sql(t.name)})" for t in LOAD_ORDER)
