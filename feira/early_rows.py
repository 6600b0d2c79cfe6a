"""Loads that hold back rows which arrive before the rows they refer to.

``Warehouse.upsert`` rejects a whole batch if one reference has no parent yet.  Where
extracts arrive in any order, ``load_arrived`` stores the rows whose parents are there
and keeps the others in a table beside it, ``held_<table>``, until a later call finds
their parents.  The typed table and the held rows change together or not at all, so no
row is lost or in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .catalog import spec
from .warehouse import LoadResult, Warehouse

_ORPHAN = "__orphan"


def held_rows(wh: Warehouse, name: str) -> DataFrame:
    """The rows of a table that wait for their parents; none if nothing was ever held."""
    t = spec(name)
    version = wh.versions.get(f"held_{t.name}")
    return wh.rows_at(version) if version else wh.spark.createDataFrame([], t.schema)


def load_arrived(wh: Warehouse, name: str, extract: DataFrame | None = None) -> LoadResult:
    """Upsert the rows of a batch, and those held earlier, whose parents are stored; hold the others.

    Without ``extract`` only the held rows are tried again, as after a load of parents.
    A row of the batch replaces a held one with the same key.  A NULL reference needs no
    parent.  NULL keys and over-long fixed-width values reject the whole batch with
    ``LoadError``.  Loading the same rows again changes nothing.
    """
    t = spec(name)
    wh.ensure_tables()
    waiting = held_rows(wh, name)
    batch, staged, _ = wh.reduced_batch(t, waiting.limit(0) if extract is None else extract)
    rows = batch.unionByName(waiting.join(batch, list(t.key), "left_anti").select(*t.columns))
    rows = rows.withColumn(_ORPHAN, F.lit(False))
    for column, parent in t.references.items():
        known = wh[parent].select(F.col(spec(parent).key[0]).alias(column), F.lit(True).alias("__known"))
        missing = F.col(column).isNotNull() & F.col("__known").isNull()
        rows = rows.join(known, column, "left").withColumn(_ORPHAN, F.col(_ORPHAN) | missing).drop("__known")
    rows = rows.select(*t.columns, _ORPHAN).checkpoint()
    arrived, held = (rows.where(c).drop(_ORPHAN) for c in (~F.col(_ORPHAN), F.col(_ORPHAN)))
    current = wh.versions[t.name]
    version = wh.merged(t.name, arrived, arrived.count())
    changed = [version] if version is not current else []
    if not held.exceptAll(waiting).isEmpty() or not waiting.exceptAll(held).isEmpty():
        changed.append(wh.write_base(f"held_{t.name}", held))
    if changed:
        wh.commit(changed)
    return LoadResult(t.name, staged, version.row_count, "loaded")
