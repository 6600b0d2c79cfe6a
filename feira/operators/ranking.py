"""Top-k per group.

``row_number() <= k`` over a window is planned by Spark with a partial
``WindowGroupLimit`` before the shuffle, so each input partition sends at
most ``k`` rows per group.  A group that holds a large share of the rows
therefore costs ``k`` rows per partition, not all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_column: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ranks have no gaps.

    ``order`` must make the ranking total (end with a unique tie-break)
    for the result to be deterministic.  NULL group values form a group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k)
