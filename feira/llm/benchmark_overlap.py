"""Benchmark decontamination: passages of test questions and answers found in documents.

Every item's words give windows of consecutive words.  An Aho-Corasick automaton
over all windows reads each normalised document once, and the words it hits are
mapped back to offsets in the original text.

The windows go to every worker, so their size is checked: sets of windows too
large for one automaton are cut into blocks, and the documents are scanned once
per block.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import WORD_PATTERN, ascii_lower, row_key, text_function, with_fields, words_of

#: Characters of windows in one automaton; it takes up to about 60 bytes for each.
BLOCK_CHARS = 4_000_000


def item_windows(items: DataFrame, id: str, text: str, window_words: int) -> DataFrame:
    """(window, item_ids): every distinct window and the ids, as text, of the items that have it.

    An item of fewer words is one window; one without words has none.
    """
    words = F.regexp_extract_all(ascii_lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD_PATTERN), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window_words - 1), F.lit(1)))
    return (
        items.select(F.col(id).cast("string").alias("item"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, window_words), " "))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("item_ids"))
    )


@lru_cache(maxsize=1)
def _automaton(windows: bytes) -> ahocorasick.Automaton | None:
    """From lines of windows to an automaton that yields (line number, words)."""
    if not windows:
        return None
    automaton = ahocorasick.Automaton()
    for i, window in enumerate(windows.split(b"\n")):
        automaton.add_word(f" {window.decode('latin-1')} ", (i, window.count(b" ") + 1))
    automaton.make_automaton()
    return automaton


def _hits(text: bytes | None, windows: bytes) -> tuple[int, list[int], list[int]]:
    """Number of words, places of the words hit, and numbers of the windows that occur."""
    words = words_of(text)
    automaton = _automaton(windows)
    if not words or automaton is None:
        return len(words), [], []
    joined = f" {b' '.join(words).decode('latin-1')} "  # a character for each byte
    found = list(automaton.iter(joined))
    if not found:
        return len(words), [], []
    ends = {at: i for i, at in enumerate(accumulate(len(w) + 1 for w in words))}
    places = {i for at, (_, n) in found for i in range(ends[at] - n + 1, ends[at] + 1)}
    return len(words), sorted(places), sorted({number for _, (number, _) in found})


def _scan(docs: DataFrame, text: str, windows: list) -> DataFrame:
    """Add n_words, hit_words and item_ids for one block of windows."""
    spark = docs.sparkSession
    lines = spark.sparkContext.broadcast("\n".join(w["window"] for w in windows).encode())
    items = spark.sparkContext.broadcast([w["item_ids"] for w in windows])

    def scan(data: bytes | None) -> tuple:
        n, places, numbers = _hits(data, lines.value)
        return n, places, sorted({item for i in numbers for item in items.value[i] if item is not None})

    fields = {"n_words": "bigint", "hit_words": "array<int>", "item_ids": "array<string>"}
    return with_fields(docs, text_function(scan, fields)(F.col(text)), fields)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add n_words, hit_words (places from 0) and item_ids (items with occurring windows, sorted as text).

    Words are compared without case (A-Z) and punctuation.  NULL texts have no words.
    Items without an id hit words but are not named.  Every row is judged alone, and
    columns of ``docs`` with the result's names are replaced.
    """
    windows = item_windows(items, item_id, item_text, window_words).checkpoint()
    chars = windows.agg(F.sum(F.length("window") + 1)).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    if blocks == 1:
        return _scan(docs, text, windows.collect())
    # Only texts with hits come out of each scan; they are joined to the documents by a digest.
    docs = docs.withColumn("__text", row_key(F.col(text)))
    scans = [
        _scan(
            docs.select("__text", text), text, windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == b).collect()
        ).where(F.size("hit_words") > 0)
        for b in range(blocks)
    ]
    hits = scans[0]
    for more in scans[1:]:
        hits = hits.unionByName(more)
    hits = hits.groupBy("__text").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
    )
    counted = _scan(docs, text, []).drop("hit_words", "item_ids")
    return counted.join(hits, "__text", "left").drop("__text").withColumns({
        "hit_words": F.coalesce("hit_words", F.array().cast("array<int>")),
        "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
    })


def hit_spans(overlaps: DataFrame, text: str = "text") -> DataFrame:
    """Add ``hit_spans`` to the result of ``find_overlaps``: (start, end) of each run of hit words.

    They are code points of the original text, flattened: start, end, start, end, ...
    """

    def spans(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for data, hit in zip(texts, places):
            hit, spans = set(hit.as_py() or ()), []
            words = re.finditer(WORD_PATTERN.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60"), data.as_py() or "") if hit else ()
            for i, word in enumerate(words):
                if i in hit:
                    if i - 1 in hit:
                        spans[-1] = word.end()
                    else:
                        spans += word.span()
            out.append(spans)
        return pa.array(out, pa.list_(pa.int32()))

    return overlaps.withColumn("hit_spans", F.arrow_udf(spans, "array<int>")(F.col(text), F.col("hit_words")))

