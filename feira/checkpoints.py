"""The shared folder for checkpoints, and disk space between them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir``, else a folder in the warehouse directory.

    Local and cluster sessions follow the same rule.  On a cluster the warehouse
    directory is shared by all executors, as the checkpoint folder has to be.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return context.getCheckpointDir()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each step that ends meanwhile, not only when the session is short of memory.

    For steps that end in a checkpoint, from which the next ones read.
    """
    before = spark.conf.get(_FREES_SHUFFLES, "false")
    spark.conf.set(_FREES_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREES_SHUFFLES, before)
