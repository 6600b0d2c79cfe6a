"""Quality rules: repetition inside a text, and lines that recur across a host's documents.

A line that many different documents of one host carry is boilerplate: menus,
notices, footers.  Lines are normalised and hashed, and different texts are counted
per host and line.  Lines in more than a share of the host's texts are removed.  A
document that loses most of its text that way, or that fails the rules on its own
words, is rejected.

Only DataFrame functions run on rows, and only hashes are shuffled.  Copies of a
text count once; a line is counted per partition before the shuffle, so a line
that every document carries costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import LOWER, UPPER

SYMBOLS = "#*$%&|<>"
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
_DIGITS = "0123456789"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _covered_words(windows: Column, window: int) -> Column:
    """Words inside windows whose hash occurs twice or more; ``windows`` has a hash for each start."""

    def repeated(placed: Column) -> Column:
        # Sorted by hash, a repeated window has an equal neighbour.
        return F.filter(
            F.transform(
                placed,
                lambda x, i: F.when(
                    (x["h"] == F.get(placed, i - 1)["h"]) | (x["h"] == F.get(placed, i + 1)["h"]), x["i"]
                ),
            ),
            lambda i: i.isNotNull(),
        )

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _with(placed, lambda p: _with(F.array_sort(repeated(p)), covered))


def text_statistics(docs: DataFrame, text: str = "text", window: int = 8) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words for each whole text.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words in windows of
    ``window`` words that occur twice or more.  NULL and empty texts have none of these.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.translate(x, _SPACE, "") != "")
    size = F.size("__hashes")
    windows = F.when(
        size >= window,
        F.transform(F.sequence(F.lit(1), size - (window - 1)), lambda i: F.xxhash64(F.slice("__hashes", i, window))),
    )
    unique = F.col("__windows").isNull() | (F.size(F.array_distinct("__windows")) == F.size("__windows"))
    return (
        docs.withColumns({
            "__hashes": F.transform(
                F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w)
            ),
            "word_chars": F.length(F.translate(whole, _SPACE, "")).cast("bigint"),
            "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("bigint"),
            "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        })
        .withColumns({"n_words": size.cast("bigint"), "__windows": windows})
        .withColumn(
            "n_repeat_words",
            F.when(unique, 0).otherwise(_covered_words(F.col("__windows"), window)).cast("bigint"),
        )
        .drop("__hashes", "__windows")
    )


#: Frequent lines up to this number (8 bytes each) are broadcast to every task.
MOST_BROADCAST_LINES = 1_000_000

#: Parts into which the documents of each host are dealt when its frequent lines are joined by a shuffle.
HOST_PARTS = 64


def _line_keys(text: Column) -> Column:
    """A hash for each ``\\n``-separated line, without case (A-Z), digits and outer spaces; NULL for blank lines."""
    normal = F.split(F.translate(text, UPPER + _DIGITS, LOWER + "0" * 10), "\n")
    trimmed = F.transform(normal, lambda line: F.btrim(line, F.lit(_SPACE)))
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def frequent_lines(docs: DataFrame, host: str, text: str, max_documents: int, max_share: float) -> DataFrame:
    """(host_key, lines): per host, the keys of lines that recur in too many of its different texts.

    Too many are more than ``max_share`` of the host's different texts, and more than
    ``max_documents``.  A host therefore has at most ``1 / max_share`` times as many such
    lines as its texts have on average.
    """
    texts = (
        docs.where(F.col(text).isNotNull())
        .select(
            F.xxhash64(host).alias("host_key"),
            F.xxhash64(text).alias("text1"),
            F.hash(text).alias("text2"),
            F.array_distinct(_line_keys(F.col(text))).alias("lines"),
        )
        .groupBy("host_key", "text1", "text2")
        .agg(F.first("lines").alias("lines"))
    )
    # The NULL key occurs once for each text, so its count is the number of the host's texts.
    keys = F.array_append(F.filter("lines", lambda key: key.isNotNull()), F.lit(None).cast("bigint"))
    counts = (
        texts.select("host_key", F.explode(keys).alias("line"))
        .groupBy("host_key", "line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > max_documents)
        .checkpoint()
    )
    totals = counts.where("line IS NULL").select("host_key", F.col("documents").alias("texts"))
    return (
        counts.where("line IS NOT NULL")
        .join(totals, "host_key")
        .where(F.col("documents") > max_share * F.col("texts"))
        .groupBy("host_key")
        .agg(F.collect_list("line").alias("lines"))
    )


def _with_frequent_lines(docs: DataFrame, frequent: DataFrame, host: str, text: str) -> DataFrame:
    """Add ``__frequent``, the keys of the host's frequent lines, to every row."""
    frequent = frequent.select(F.col("host_key").alias("__host"), F.col("lines").alias("__frequent")).checkpoint()
    keyed = docs.withColumn("__host", F.xxhash64(host))
    if (frequent.agg(F.sum(F.size("__frequent"))).first()[0] or 0) <= MOST_BROADCAST_LINES:
        return keyed.join(F.broadcast(frequent), "__host", "left").drop("__host")
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
    return (
        keyed.withColumn("__part", F.pmod(F.xxhash64(text), F.lit(HOST_PARTS)).cast("int"))
        .join(frequent.withColumn("__part", parts), ["__host", "__part"], "left")
        .drop("__host", "__part")
    )


def _without_lines(text: Column, frequent: Column) -> Column:
    """The text without the lines whose keys are among ``frequent``; the other lines stay as they are."""

    def rest(keys: Column) -> Column:
        return _with(
            F.array_intersect(keys, frequent),
            lambda found: F.when(F.size(found) == 0, text).otherwise(
                F.array_join(
                    F.filter(
                        F.split(text, "\n"),
                        lambda line, i: ~F.coalesce(F.array_contains(found, F.get(keys, i)), F.lit(False)),
                    ),
                    "\n",
                )
            ),
        )

    return F.when(frequent.isNull() | text.isNull(), text).otherwise(_with(_line_keys(text), rest))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    window: int = 8,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_documents: int = 10,
    max_share: float = 0.1,
    max_boilerplate: float = 0.8,
) -> DataFrame:
    """Add the text's statistics, clean_text, boilerplate_chars, base_failed and kept to every row.

    ``clean_text`` is the text without the lines that recur in more than ``max_share`` of
    the host's different texts, and in more than ``max_documents``; every occurrence goes.
    ``boilerplate_chars`` counts the characters of words that went with them.

    ``base_failed`` marks texts with under ``min_words`` words or with over
    ``max_repeat_percent`` percent of words in repeated windows.  ``kept`` is false for
    those, and for texts that lost over ``max_boilerplate`` of their word characters.

    NULL texts count as empty and fail, and their ``clean_text`` is NULL; documents with a
    NULL host form one host.  Repeated rows get equal results.  Columns with the result's
    names are replaced.
    """
    frequent = frequent_lines(docs, host, text, max_documents, max_share)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.length(F.translate(F.coalesce("clean_text", F.lit("")), _SPACE, ""))
    return (
        _with_frequent_lines(text_statistics(docs, text, window), frequent, host, text)
        .withColumn("clean_text", _without_lines(F.col(text), F.col("__frequent")))
        .withColumn("boilerplate_chars", F.col("word_chars") - left)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("boilerplate_chars") <= max_boilerplate * F.col("word_chars")))
        .drop("__frequent")
    )
