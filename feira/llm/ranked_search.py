"""Ranked lexical search: the best documents for each of a set of items, by the rarity of shared terms.

The search is reversed.  The items, not the documents, are indexed: an inverted
index from term to items goes to every worker, and each document's term counts pass
through it once.  A worker keeps a bounded list of the best documents per item; the
lists of all workers are merged at the end.  So documents are never shuffled, and
what leaves a task depends on the number of items alone.

The index is sent to all workers, so its size is bounded: larger sets of items are
searched in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import words_of

#: Characters of item text in one block's index.
BLOCK_CHARS = 4_000_000

#: Cells of the table (documents by items) that a worker scores at once.
CELLS = 1_000_000

DOCUMENTS, TERMS = -1, -2  # rows of the statistics that stand for no term


class ItemIndex:
    """Terms of a block of items, and for each term the items that have it."""

    def __init__(self, texts: list[bytes | None]):
        terms = [sorted(set(words_of(t))) for t in texts]
        self.items = len(texts)
        self.number = {t: i for i, t in enumerate(sorted({t for some in terms for t in some}))}
        pairs = sorted((self.number[t], item) for item, some in enumerate(terms) for t in some)
        self.postings = np.array([item for _, item in pairs], np.int64)
        self.lengths = np.bincount(np.array([t for t, _ in pairs], np.int64), minlength=len(self.number))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def counts(self, text: bytes | None) -> tuple[int, list[int], list[int]]:
        """All terms of a document with repeats, then the numbers and counts of those that items have."""
        words = words_of(text)
        found = [(self.number[t], n) for t, n in Counter(words).items() if t in self.number]
        return len(words), [t for t, _ in found], [n for _, n in found]

    def scores(self, sizes: np.ndarray, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray,
               weights: np.ndarray) -> np.ndarray:
        """Scores of some documents (rows) for all items (columns).

        ``sizes`` is each document's length figure; ``docs``, ``terms`` and ``counts``
        list the terms found.  Sums stay far below 2**53, so doubles hold them exactly.
        """
        value = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * sizes[docs]))
        n = self.lengths[terms]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.starts[terms], n)
        cells = np.repeat(docs, n) * self.items + self.postings[place]
        total = np.bincount(cells, np.repeat(value, n).astype(float), len(sizes) * self.items)
        return total.astype(np.int64).reshape(len(sizes), self.items)


def _statistics(texts: DataFrame, index) -> dict[int, int]:
    """Documents with a term, terms with repeats, and documents that hold each term of the items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                n, terms, _ = index.value.counts(text.as_py())
                found.update(terms)
                found[DOCUMENTS] += n > 0
                found[TERMS] += n
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    rows = texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return dict(map(tuple, rows.collect()))  # one row per term of this block's items


def _best_documents(texts: DataFrame, index, stats: dict[int, int], k: int) -> DataFrame:
    """(item, id, score): every task's ``k`` best documents for each item number."""
    n_docs, n_terms = stats.get(DOCUMENTS, 0), stats.get(TERMS, 0)
    weights = np.zeros(len(index.value.number), np.int64)
    for term, df in stats.items():
        if term >= 0:
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        best: list[list] = [[] for _ in range(items.items)]
        least = np.ones(items.items, np.int64)  # a lower score can't be among the best
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            step = max(1, CELLS // max(items.items, 1))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                counted = [items.counts(t.as_py()) for t in part.column("text")]
                lengths = [len(terms) for _, terms, _ in counted]
                if not sum(lengths):
                    continue
                sizes = np.array([10 + (90 * n * n_docs) // max(n_terms, 1) for n, _, _ in counted], np.int64)
                scores = items.scores(
                    sizes,
                    np.repeat(np.arange(len(counted)), lengths),
                    np.array([t for _, terms, _ in counted for t in terms], np.int64),
                    np.array([c for _, _, counts in counted for c in counts], np.int64),
                    weights,
                )
                ids = part.column("id").to_pylist()
                for doc, item in zip(*map(np.ndarray.tolist, np.nonzero(scores >= least))):
                    ranked = best[item]
                    ranked.append((-int(scores[doc, item]), ids[doc] is None, ids[doc]))
                    if len(ranked) >= 4 * k:
                        best[item] = heapq.nsmallest(k, ranked)
                        least[item] = -best[item][-1][0]
        rows = [(item, *entry) for item, ranked in enumerate(best) for entry in heapq.nsmallest(k, ranked)]
        if rows:
            numbers, scores, _, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(ids, kind), pa.array([-s for s in scores], pa.int64())],
                ["item", "id", "score"],
            )

    return texts.mapInArrow(search, f"item bigint, id {texts.schema['id'].dataType.simpleString()}, score bigint")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    k: int = 10,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The ``k`` best documents of each item: item id, rank (from 1), document id, score.

    Terms are words without case (A-Z) and punctuation.  A shared term adds more the
    fewer documents hold it and the more often a document has it, less so in long
    documents; all is integer arithmetic, so equal scores are exact ties, which go by
    ascending document id, a NULL id last.

    NULL and empty texts have no terms: such items get no rows and such documents are
    never found.  Repeated rows count and rank one by one; each row of ``items`` is
    searched by itself.  Other columns of both tables are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    wanted = items.select(F.col(item_id).alias("id"), F.col(item_text).cast("binary").alias("text")).checkpoint()
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_chars))
    found = []
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["text"] for r in rows]))
        best = _best_documents(texts, index, _statistics(texts, index), k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(
            [(i, r["id"]) for i, r in enumerate(rows)], f"item bigint, item_id {wanted.schema['id'].dataType.simpleString()}"
        )
        result = ranked.join(F.broadcast(names), "item").select(
            F.col("item_id").alias(item_id), "rank", F.col("id").alias(id), "score"
        )
        found.append(result.checkpoint())  # at most k rows per item; the index is no longer needed
        index.destroy()
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole
