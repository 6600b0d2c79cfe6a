"""Keyed operators: reduction to one row per key, upsert and key checks.

Reduction keeps, per key, the row that is greatest by its non-key columns
compared left to right with NULL lowest.  It is a ``max`` over a struct of
those columns, which Spark computes with a partial aggregate on the map side
before the shuffle, so repeated keys are collapsed before they travel and a
hot key never gathers its raw rows in one task.  Because ``max`` is
idempotent and commutative, reducing in any grouping of increments gives the
same survivor; the streaming jobs rely on that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEST = "__best"


def greatest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (default: the other columns in order).

    Comparison is left to right; NULL is lower than any value; text compares
    in code-point order.  Exact repeats collapse.  Output columns keep the
    input order.
    """
    key = list(key)
    values = [c for c in df.columns if c not in key]
    order = list(order) if order is not None else values
    rest = [c for c in values if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    reduced = df.groupBy(*key).agg(F.max(packed).alias(_BEST))
    return reduced.select(*[F.col(c) if c in key else F.col(f"{_BEST}.{c}").alias(c) for c in df.columns])


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite every non-key column of existing keys.

    ``batch`` must already hold one row per key.  Target rows whose key is
    absent from the batch are kept; nothing is deleted.  A table made only of
    key columns becomes insert-if-absent.  Running it again with the same
    batch gives the same rows.
    """
    key = list(key)
    kept = target.join(batch.select(*key), on=key, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))


def merge_greatest(current: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep per key the greatest row of the current table and a batch.

    Unlike :func:`upsert`, a lesser or repeated row cannot replace a greater
    one, so applying batches in any order or more than once converges to the
    same table.
    """
    return greatest_per_key(current.unionByName(batch.select(*current.columns)), key)


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key.

    A left anti join: Spark shuffles both sides on the key, or broadcasts the
    parent keys when their measured size is under the broadcast threshold.
    """
    pc = parent_column or column
    keys = parent.select(F.col(pc).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, on=column, how="left_anti")
