"""Near-duplicate groups by SimHash: fingerprints that differ in a few bits are linked.

Links are found by multi-index hashing.  A fingerprint is cut in two halves; of
two fingerprints at most ``d`` bits apart, one half differs in ``d // 2`` bits or
less.  Both fingerprints enumerate a Hamming ball of half that radius around each
half, so they meet in a table entry, and complete distances are verified there.

Documents with equal fingerprints are one entry, whatever their number.  Table
entries with few fingerprints are compared directly.  In crowded entries, as large
groups of near copies make them, fingerprints are first linked to a neighbour in a
small ball around the whole fingerprint, and then only those not yet connected are
compared.  In huge entries a larger ball does all the work: the fingerprints that
meet there are within the distance, so they are linked to one of them and never
compared.  No connection is lost in any of these ways.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..checkpoints import ensure_checkpoint_dir
from .components import connected_components
from .fingerprints import simhash_column

#: Table entries with up to so many fingerprints are compared directly.
SMALL_ENTRY = 16

#: Those with up to so many, after linking close neighbours.
CROWDED_ENTRY = 1024


def _ball(bits: int, radius: int) -> Column:
    """All bit masks over ``bits`` bits with up to ``radius`` bits set."""
    masks = [sum(1 << i for i in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    return F.from_json(F.lit(str(signed)), "array<bigint>")


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    Any two such fingerprints are linked directly or through others that are
    themselves linked by such distances.
    """
    value = F.col("fingerprint")
    low, high = value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32)
    ball = _ball(32, -(-(max_distance // 2) // 2))
    keys = F.concat(
        F.transform(ball, lambda m: low.bitwiseXOR(m)),
        F.transform(ball, lambda m: high.bitwiseXOR(m).bitwiseOR(F.lit(1 << 32))),
    )
    entries = (
        fingerprints.select(value, F.explode(keys).alias("key"))
        .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("key")))
        .where("size > 1")
        .checkpoint()
    )

    crowded = entries.where(F.col("size") > SMALL_ENTRY)
    close = _meetings(crowded.select(value).distinct(), 2 * min(max_distance // 2, 1)).checkpoint()
    roots = connected_components(close)
    partly = crowded.where(F.col("size") <= CROWDED_ENTRY).join(roots, value == F.col("node"), "left")
    comparable = (
        entries.where(F.col("size") <= SMALL_ENTRY)
        .select("key", value, value.alias("root"))
        .unionByName(partly.select("key", value, F.coalesce("root", "fingerprint").alias("root")))
    )
    one = comparable.select("key", value.alias("a"), F.col("root").alias("root_a"))
    other = comparable.select("key", value.alias("b"), F.col("root").alias("root_b"))
    near = one.join(other, "key").where(
        (F.col("root_a") < F.col("root_b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )
    huge = entries.where(F.col("size") > CROWDED_ENTRY).select(value).distinct()
    return near.select("a", "b").unionByName(close).unionByName(_meetings(huge, max_distance)).distinct()


def _meetings(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart, without comparing pairs.

    Two such fingerprints have a value between them, half the distance from one and
    the rest from the other.  Every value links those around it to one centre.
    """
    value = F.col("fingerprint")
    within = F.bit_count(value.bitwiseXOR(F.col("between"))) <= distance // 2
    around = F.explode(F.transform(_ball(64, -(-distance // 2)), lambda m: value.bitwiseXOR(m)))
    return (
        fingerprints.select(value, around.alias("between"))
        .withColumn("centre", F.min(F.when(within, value)).over(Window.partitionBy("between")))
        .where("centre <> fingerprint")
        .select(F.col("centre").alias("a"), value.alias("b"))
        .distinct()
    )


def simhash_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row (id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among all documents that can be reached over
    links of at most ``max_distance`` differing bits, the document itself included.
    NULL and empty texts have fingerprint 0 and are linked like any other.  A NULL id
    never names a component unless all its rows lack one.  Repeated rows are repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id), simhash_column(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(id).alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        id, "fingerprint", "component_id"
    )
