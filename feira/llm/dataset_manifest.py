"""Merkle manifest: one digest for a whole table, and for each row the proof that it belongs to it.

Every row is a leaf.  Leaves are ordered by id within their group (such as a language),
and runs of ``arity`` consecutive nodes are hashed together, level by level, to the
group's subroot; the subroots, ordered by group, are hashed likewise to the root.

Inner nodes are stored as rows that name their parent.  A recursive query then climbs
from every row's present value to the root: at each node it appends the node's other
children to the proof and hashes the climbing digest in their midst.  If the digest
that arrives differs from the root, the row has changed since the manifest was made.
Rows of one run share everything above it, so they climb together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARITY = 8
WIDTH = 32  # bytes of a digest
TOP = -1  # the tree over the subroots

_CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT tree, ids, children, folded, CAST(X'' AS BINARY) AS proof, up, slot FROM {{starts}}
  UNION ALL
  SELECT c.tree, c.ids, c.children,
    transform(c.folded, f -> unhex(sha2(lower(hex(concat(
      substring(n.children, 1, {WIDTH} * c.slot), f, substring(n.children, {WIDTH} * c.slot + {WIDTH + 1}, length(n.children))))), 256))),
    concat(c.proof, substring(n.children, 1, {WIDTH} * c.slot), substring(n.children, {WIDTH} * c.slot + {WIDTH + 1}, length(n.children))),
    n.up, n.slot
  FROM climb c JOIN {{nodes}} n ON c.up = n.node
)
SELECT tree, ids, children, folded, proof FROM climb WHERE up IS NULL
"""


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (32 bytes) of a row: each value as its UTF-8 length, a colon and its text, ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _joint(children: Column) -> Column:
    """Digest of consecutive digests, which are hashed as hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def _cut(children: Column, slot: Column) -> tuple[Column, Column]:
    """The digests before and after the one at ``slot``."""
    return F.substring(children, F.lit(1), slot * WIDTH), F.substring(children, slot * WIDTH + (WIDTH + 1), F.length(children))


def _placed(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 0) in its group and ``width`` (rows of the group) to every row.

    Rows are sorted in ranges, so a large group is spread over many tasks; only the
    number of rows per range and group is summed up in order.
    """
    at = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    at = at.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)).checkpoint()
    runs = at.groupBy(group, "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("range")) - F.col("n")
    runs = runs.select(group, "range", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("width"))
    return at.join(runs, [group, "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _parents(trees: int, level: int, arity: int) -> dict[str, Column]:
    """Name of a node's parent and its slot there; NULL for the root.  ``level`` is that of the parent."""
    tree, place = F.col("tree"), F.col("place")
    inner, subroot = F.col("width") > 1, (tree != TOP) & F.lit(trees > 1)
    above = F.concat_ws("/", F.lit(TOP), F.lit(1), F.floor(tree / arity))
    return {
        "up": F.when(inner, F.concat_ws("/", tree, F.lit(level), F.floor(place / arity))).when(subroot, above),
        "slot": F.when(inner, place % arity).when(subroot, tree % arity).cast("int"),
    }


def _levels(nodes: DataFrame, level: int, trees: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All nodes above ``nodes`` (tree, width, place, digest; ``level`` counts from the leaves), and the last of each tree."""
    inner, last = [], nodes.where("width = 1").select("tree", "digest")
    while not (nodes := nodes.where("width > 1")).isEmpty():
        level += 1
        run = F.floor(F.col("place") / arity).alias("place")
        joined = nodes.groupBy("tree", F.ceil(F.col("width") / arity).alias("width"), run).agg(
            F.aggregate(F.array_sort(F.collect_list(F.struct("place", "digest"))), F.lit(b""), lambda a, c: F.concat(a, c["digest"])).alias("children")
        )
        nodes = joined.withColumns({
            "digest": _joint(F.col("children")),
            "node": F.concat_ws("/", "tree", F.lit(level), "place"),
            **_parents(trees, level + 1, arity),
        }).checkpoint()
        inner.append(nodes.select("node", "children", "up", "slot"))
        last = last.unionByName(nodes.where("width = 1").select("tree", "digest"))
    return inner, last


def _climb(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Follow each row of ``starts`` to the root.  Spark's limit on the rows of a recursive query is lifted meanwhile."""
    spark, setting = starts.sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        return spark.sql(_CLIMB, starts=starts, nodes=nodes).checkpoint()
    finally:
        spark.conf.set(setting, before)


def verify_rows(
    docs: DataFrame,
    columns: Sequence[str],
    present: Mapping[str, Column] | None = None,
    id: str = "doc_id",
    group: str = "lang",
    arity: int = ARITY,
) -> DataFrame:
    """Make the manifest of a table and check every row's present values against it.

    ``columns`` are hashed in their order; ``present`` gives the values that some of them
    have now, where they may differ from those that the manifest was made of.  Returns per row: id,
    leaf, subroot, root, proof_sha256 (digest of the proof), folded_root (where the
    present values lead) and verified (whether that is the root), all digests in hexadecimal.

    A NULL id or group comes first; rows with the same id are ordered by their digests,
    so repeated rows are leaves of their own.  A group of one row has the row's digest as
    subroot.  An empty table gives no rows.  Other columns play no part.
    """
    now = {c: F.col(c) for c in columns} | dict(present or {})
    leaves = docs.select(
        F.col(id).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
        row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([now[c] for c in columns]).alias("found"),
    ).checkpoint()
    groups = leaves.select("group").distinct().withColumn("all", F.lit(TOP))
    groups = _placed(groups, "all", ["group"]).select("group", F.col("place").alias("tree")).checkpoint()
    trees = groups.count()
    placed = _placed(leaves, "group", ["id", "leaf"]).join(groups, "group")

    # The first level keeps the rows of each run; a group of one row passes its digest on.
    runs = placed.groupBy("tree", "width", F.floor(F.col("place") / arity).alias("place")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("place").alias("p"), "leaf", "found", "id"))).alias("rows")
    )
    children = F.aggregate("rows", F.lit(b""), lambda a, r: F.concat(a, r["leaf"]))
    runs = runs.withColumn("children", children).withColumn("lone", F.col("width") == 1)

    def fold(row: Column, i: Column) -> Column:
        before, after = _cut(F.col("children"), i)
        return F.when(F.col("lone"), row["found"]).otherwise(_joint(F.concat(before, row["found"], after)))

    runs = runs.select(
        "tree", "place", F.ceil(F.col("width") / arity).alias("width"), "children",
        F.when(F.col("lone"), F.col("children")).otherwise(_joint(F.col("children"))).alias("digest"),
        F.transform("rows", lambda r: r["id"]).alias("ids"),
        F.transform("rows", fold).alias("folded"),
    ).withColumns(_parents(trees, 2, arity)).checkpoint()

    inner, subroots = _levels(runs.select("tree", "width", "place", "digest"), 1, trees, arity)
    subroots = subroots.checkpoint()
    top = subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(trees).cast("bigint").alias("width"), F.col("tree").alias("place"), "digest")
    above, root = _levels(top, 0, trees, arity)
    nodes = runs.select(F.lit("").alias("node"), "children", "up", "slot").limit(0)
    for level in [*inner, *above]:
        nodes = nodes.unionByName(level)
    starts = runs.select("tree", "ids", "children", "folded", "up", "slot")
    climbed = _climb(starts, nodes.checkpoint())

    def text(digest: str | Column) -> Column:
        return F.lower(F.hex(digest))

    rows = climbed.join(subroots.withColumnRenamed("digest", "subroot"), "tree")
    rows = rows.select("children", "folded", "proof", "subroot", F.posexplode("ids").alias("i", "id"))
    before, after = _cut(F.col("children"), F.col("i"))
    top_digest = root.first()
    return rows.select(
        F.col("id").alias(id),
        text(F.substring("children", F.col("i") * WIDTH + 1, F.lit(WIDTH))).alias("leaf"),
        text("subroot").alias("subroot"),
        F.lit(top_digest and bytes(top_digest["digest"]).hex()).cast("string").alias("root"),
        F.sha2(text(F.concat(before, after, "proof")), 256).alias("proof_sha256"),
        text(F.get("folded", F.col("i"))).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
