"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_SEED = 42


def simhash(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text, as an unsigned number; 0 for a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    Every shingle of ``shingle_words`` words votes, repeats included; a shorter
    text is one shingle.  A bit is set if more than half of the shingles set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())], "<u8"
    )
    votes = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 65536):  # 64 bytes a shingle: bound what one long text needs
        bits = np.unpackbits(hashes[block : block + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a BIGINT with the same 64 bits."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return F.arrow_udf(fingerprints, T.LongType())(text.cast("binary"))
