"""Exact merge-type SentencePiece encoding by backtracking, and decoding.

A merge-type tokenizer joins the best-scored neighbouring pieces until nothing
fits.  The same result can be found from left to right: a sequence of pieces is
the encoding exactly if every adjacent pair, joined and merged anew, falls apart
into that pair again.  So the encoder takes the longest piece at each place (all
found in one Aho-Corasick pass), checks it against its predecessor, tries shorter
pieces if they do not go together, steps back if none does, and remembers failed
places in a bitfield, so that no place is tried twice.

Words are encoded alone and remembered, as no piece spans the end of a word.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import text_function, with_fields

SPACE = "▁"

#: Words, and pairs of pieces, that a worker process remembers at most.
REMEMBERED_WORDS = 500_000
REMEMBERED_PAIRS = 250_000


class Memory(dict):
    """Up to ``size`` values by key; what was not asked for in a while goes first."""

    def __init__(self, size: int) -> None:
        super().__init__()
        self.half = size // 2
        self.older: dict = {}

    def __missing__(self, key: str):
        """A value from the older half, which counts as new again; None if there is none."""
        value = self.older.get(key)
        if value is not None:
            self[key] = value
        return value

    def __setitem__(self, key: str, value) -> None:
        if len(self) >= self.half:
            self.older = self.copy()
            self.clear()
        super().__setitem__(key, value)


class PieceCodec:
    """Encoder and decoder for a merge-type model with byte fallback and without text normalisation."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special(i)}
        self.scores = {p: library.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if library.is_byte(i)}
        self.numbers = [str(i) for i in range(len(self.pieces))]
        self.surfaces = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, i in self.bytes.items():
            self.surfaces[i] = bytes([byte])
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the model has pieces that span the end of a word")
        self.longest = ahocorasick.Automaton()
        for piece in self.ids:
            self.longest.add_word(piece, piece)
        self.longest.make_automaton()
        self._together = Memory(REMEMBERED_PAIRS)
        self._shorter: dict[str, str | None] = {}
        self._words = Memory(REMEMBERED_WORDS)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored pair, leftmost first, again and again."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best[0]):
                    best = score, i
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def together(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart, as they are, when their joined text is merged anew."""
        key = left + "\n" + right
        if (known := self._together[key]) is None:
            known = self._together[key] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def shorter(self, piece: str) -> str | None:
        """The next shorter piece that starts alike; None for single characters."""
        if piece not in self._shorter:
            starts = (piece[:k] for k in range(len(piece) - 1, 0, -1))
            self._shorter[piece] = next((p for p in starts if len(p) == 1 or p in self.ids), None)
        return self._shorter[piece]

    def split(self, word: str) -> list[str]:
        """The pieces of one word; characters that the vocabulary lacks stand alone."""
        # Mostly the longest piece at each place goes with its predecessor, all the way.
        found, left, known = [], "", self._together
        for _, piece in self.longest.iter_long(word):
            fits = known[left + "\n" + piece]
            if not (self.together(left, piece) if fits is None else fits):
                return self.backtrack(word)
            found.append(piece)
            left = piece
        return found if len("".join(found)) == len(word) else self.backtrack(word)

    def backtrack(self, word: str) -> list[str]:
        n = len(word)
        longest = list(word)
        for end, piece in self.longest.iter(word):
            longest[end + 1 - len(piece)] = piece  # later ends are longer
        known, found = self._together, []
        failed = 0  # a bit for each place from which the rest can't be encoded
        at, piece = 0, longest[0]
        while True:
            end = at + len(piece)
            left = found[-1] if found else ""
            fits = not failed >> end & 1 and known[left + "\n" + piece]
            if self.together(left, piece) if fits is None else fits:
                found.append(piece)
                if end == n:
                    return found
                at, piece = end, longest[end]
                continue
            less = self.shorter(piece)
            while less is None:  # nothing fits here: step back
                failed |= 1 << at
                piece = found.pop()
                at -= len(piece)
                less = self.shorter(piece)
            piece = less

    def ids_of(self, piece: str) -> list[int]:
        """The piece's id, or those of its bytes if the vocabulary lacks it."""
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]

    def words(self, text: str) -> list[str]:
        """The text cut before each run of spaces; each word lacks its first space, and the text's first had none."""
        if SPACE in text or "  " in text or text[:1] in ("", " "):
            spaced = SPACE + text.replace(" ", SPACE)
            return [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", spaced)] if text else []
        return text.split(" ")

    def packed(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers, one after the other."""
        known, found = self._words, []
        for word in self.words(text):
            if (ids := known[word]) is None:
                ids = known[word] = array("i", [i for p in self.split(SPACE + word) for i in self.ids_of(p)]).tobytes()
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> list[int]:
        return array("i", self.packed(text)).tolist()

    def surface(self, ids: list[int]) -> str:
        """The text of some pieces, with plain spaces; runs of byte pieces are read as UTF-8."""
        return b"".join([self.surfaces[i] for i in ids]).decode("utf-8", "replace")

    def decode(self, ids: list[int]) -> str:
        """The text of a whole encoding: the space that encoding puts in front is dropped."""
        return self.surface(ids).removeprefix(" ")


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def load_model(spark: SparkSession, model_file: str) -> Broadcast[bytes]:
    """A model file, read on the driver and sent to the workers."""
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int), the encoding of each whole text; empty for NULL and empty texts."""
    model = load_model(docs.sparkSession, model_file)

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)  # ids stay packed: as Python numbers they take ten times the memory
        ids = [codec.packed((x.as_py() or b"").decode("utf-8", "replace")) for x in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(F.col(text).cast("binary")))


def decode_texts(tokens: DataFrame, model_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids; empty for NULL."""
    model = load_model(tokens.sparkSession, model_file)

    def decode(batch: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        return pa.array([codec.decode(x.as_py() or []) for x in batch], pa.string())

    return tokens.withColumn("decoded", F.arrow_udf(decode, "string")(F.col(ids)))


def round_trip_digests(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add n_tokens, ids_sha256 and decoded_sha256: encode each whole text, decode the ids, digest both.

    The ids are digested as decimal numbers joined by commas.  NULL counts as an empty
    text, which has no tokens.  Columns of ``docs`` with these names are replaced.
    """
    model = load_model(docs.sparkSession, model_file)
    fields = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}

    def digest(data: bytes | None) -> tuple:
        codec = _codec(model.value)
        ids = codec.encode((data or b"").decode("utf-8", "replace"))
        numbers = ",".join([codec.numbers[i] for i in ids])
        return len(ids), hashlib.sha256(numbers.encode()).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()

    return with_fields(docs, text_function(digest, fields)(F.col(text)), fields)
