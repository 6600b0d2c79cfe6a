"""Versioned history of keyed rows (slowly changing rows with validity ranges).

A history holds one row per key and version with ``valid_from_batch``,
``valid_to_batch`` (NULL while current) and ``is_current``.  Applying a
batch touches only current versions: closed versions pass through
unchanged, so history is never rewritten.  The current versions and the
batch are joined on the key (both sides shuffled on it once).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = "version"
VALID_FROM = "valid_from_batch"
VALID_TO = "valid_to_batch"
CURRENT = "is_current"


def start_history(batch: DataFrame, batch_no: int) -> DataFrame:
    """Every row of a keyed batch as version 1, current from ``batch_no``."""
    return batch.select(
        "*",
        F.lit(1).alias(VERSION),
        F.lit(batch_no).alias(VALID_FROM),
        F.lit(None).cast("int").alias(VALID_TO),
        F.lit(True).alias(CURRENT),
    )


def _differs(columns: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def apply_batch(history: DataFrame, batch: DataFrame, batch_no: int, key: Sequence[str]) -> DataFrame:
    """Apply a keyed batch (one row per key) to a history.

    A new key opens version 1.  A row that differs from the current version
    in any column (NULL equals NULL) closes it at ``batch_no`` and opens the
    next version; an equal row changes nothing.
    """
    key = list(key)
    values = [c for c in batch.columns if c not in key]
    closed = history.where(~F.col(CURRENT))
    current = history.where(F.col(CURRENT)).alias("h")
    b = batch.alias("b")
    cond = [F.col(f"h.{k}") == F.col(f"b.{k}") for k in key]
    j = current.join(b, on=cond, how="full_outer")
    has_h = F.col(f"h.{key[0]}").isNotNull()
    has_b = F.col(f"b.{key[0]}").isNotNull()
    changed = has_h & has_b & _differs(values, "h", "b")

    def as_history(side: str, version: Column, valid_from: Column, valid_to: Column, current_flag: Column):
        return F.struct(
            *[F.col(f"{side}.{c}").alias(c) for c in key + values],
            version.cast("int").alias(VERSION),
            valid_from.cast("int").alias(VALID_FROM),
            valid_to.cast("int").alias(VALID_TO),
            current_flag.alias(CURRENT),
        )

    kept = as_history("h", F.col(f"h.{VERSION}"), F.col(f"h.{VALID_FROM}"),
                      F.when(changed, F.lit(batch_no)).otherwise(F.col(f"h.{VALID_TO}")),
                      ~changed)
    opened = as_history("b", F.coalesce(F.col(f"h.{VERSION}") + 1, F.lit(1)), F.lit(batch_no),
                        F.lit(None), F.lit(True))
    rows = F.array_compact(F.array(
        F.when(has_h, kept),
        F.when(has_b & (~has_h | changed), opened),
    ))
    out = j.select(F.explode(rows).alias("r")).select("r.*")
    return closed.select(*out.columns).unionByName(out)
