"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found by the
forward algorithm; a text's is the product over its words.  The language with the
greatest posterior wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import text_function, with_fields, words_of

UNKNOWN = "und"

#: After so many characters of a word, its products are brought back into range.
RESCALE_AFTER = 24

#: Brings a piece's probability times this, to the power of its length, near 1.
_CHARACTER_SCALE = 12.0

_UNSEEN_CHARACTER = 1e-5


def load_vocabulary(model_file: str) -> list[str]:
    """The distinct pieces of a SentencePiece model that consist of letters, lower-cased."""
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (library.id_to_piece(i).strip("▁").lower() for i in range(library.get_piece_size()))
    return sorted({p for p in pieces if p.isalpha()})


class PieceLattice:
    """All places where vocabulary pieces occur in words."""

    def __init__(self, pieces: list[str]) -> None:
        self.pieces = len(pieces)
        self.longest = max(map(len, pieces), default=0)
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, i << 6 | len(piece))
        self.automaton.make_automaton()

    def arcs(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(end, length, piece) of each piece in a text, in order of end; ends are exclusive."""
        flat = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64)
        return flat[::2] + 1, flat[1::2] & 63, flat[1::2] >> 6

    def occurrences(self, words: list[str], times: list[int]) -> np.ndarray:
        """How often each piece occurs in words that occur so many times."""
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        ends, _, pieces = self.arcs("\n".join(words))
        word = np.searchsorted(starts, ends) - 1
        return np.bincount(pieces, np.array(times)[word], self.pieces).astype(np.int64)

    def scaled(self, weights: np.ndarray) -> np.ndarray:
        """Piece probabilities for ``log_probabilities``, each times the scale for its length."""
        sizes = np.ones(len(weights))
        for _, value in self.automaton.items():
            sizes[value >> 6] = value & 63
        return weights * (_CHARACTER_SCALE**sizes)[:, None]

    def log_probabilities(self, words: list[str], scaled: np.ndarray) -> np.ndarray:
        """Per word and language, the log of the probability summed over all segmentations.

        ``scaled`` has a row per piece and a column per language; the last row is
        for single characters that no piece covers.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        longest = int(lengths.max(initial=0))
        ends, sizes, pieces = self.arcs("\n".join(words))
        depth = ends - np.repeat(starts, lengths + 1)[ends - 1]  # characters from the word's start
        order = np.argsort(depth.astype(np.int8 if longest < 128 else np.int64), kind="stable")
        ends, pieces, origins = ends[order], pieces[order], (ends - sizes)[order]
        bounds = np.searchsorted(depth[order], np.arange(1, longest + 2))
        firsts = np.flatnonzero(np.concatenate([[True], ends[1:] != ends[:-1]])) if len(ends) else ends
        groups = np.searchsorted(firsts, bounds)
        forward = np.zeros((int(lengths.sum()) + len(words) + 1, scaled.shape[1]))
        forward[starts] = 1.0
        logs = np.zeros((len(words), scaled.shape[1]))
        alive = np.arange(len(words))
        for d in range(1, longest + 1):
            alive = alive[lengths[alive] >= d]
            here = starts[alive] + d
            forward[here] = forward[here - 1] * scaled[-1]
            a, b = bounds[d - 1], bounds[d]
            if a < b:
                first = firsts[groups[d - 1] : groups[d]]
                forward[ends[first]] += np.add.reduceat(forward[origins[a:b]] * scaled[pieces[a:b]], first - a, axis=0)
            if d % RESCALE_AFTER == 0:
                factor = np.maximum(forward[here], 1e-300)
                logs[alive] += np.log(factor)
                for back in range(min(d, self.longest) + 1):  # no later piece starts before these places
                    forward[here - back] /= factor
        logs += np.log(np.maximum(forward[starts + lengths], 1e-300))
        return logs - lengths[:, None] * np.log(_CHARACTER_SCALE)


@dataclass(frozen=True)
class LanguageModel:
    pieces: list[str]
    languages: list[str]
    weights: np.ndarray  # (pieces + 1, languages)
    prior: np.ndarray


def learn_languages(
    docs: DataFrame,
    vocabulary: list[str],
    text: str = "text",
    lang: str = "lang",
    learn_from: Column | None = None,
    most_documents: int = 6000,
) -> LanguageModel:
    """Estimate the piece probabilities of every language in ``lang`` from its documents.

    A piece counts wherever it occurs, since any segmentation may use it.  The fit uses a
    sample of about ``most_documents`` rows with text and language, chosen by a hash of
    the text.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    n = known.count()
    sample = known.where(F.pmod(F.xxhash64(text), F.lit(max(n, 1))) < most_documents)

    def piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, words = PieceLattice(vocabulary), {}
        documents: Counter[str] = Counter()
        for batch in batches:
            for data, of in zip(batch.column("data"), batch.column("lang").to_pylist()):
                words.setdefault(of, Counter()).update(words_of(data.as_py()))
                documents[of] += 1
        for of, counts in words.items():
            found = lattice.occurrences([w.decode("utf-8", "replace").lower() for w in counts], list(counts.values()))
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([of] * (len(seen) + 1), pa.string()),
                "piece": pa.array([*seen, -1], pa.int64()),  # -1 carries the number of documents
                "n": pa.array([*found[seen], documents[of]], pa.int64()),
            })

    rows = (
        sample.select(F.col(text).cast("binary").alias("data"), F.col(lang).alias("lang"))
        .mapInArrow(piece_counts, "lang string, piece bigint, n bigint")
        .groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        .collect()  # at most a row for each language and piece
    )
    languages = sorted({r["lang"] for r in rows})
    column = {of: i for i, of in enumerate(languages)}
    counts = np.full((len(vocabulary) + 1, len(languages)), 0.05)
    prior = np.ones(len(languages))
    for r in rows:
        if r["piece"] < 0:
            prior[column[r["lang"]]] += r["n"]
        else:
            counts[r["piece"], column[r["lang"]]] += r["n"]
    weights = counts / np.maximum(counts.sum(axis=0), 1)
    weights[-1] = _UNSEEN_CHARACTER
    return LanguageModel(vocabulary, languages, weights, np.log(prior / max(prior.sum(), 1)))


class _Scorer:
    """Log probabilities of words, remembered within a worker."""

    LIMIT = 300_000

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.lattice = model, PieceLattice(model.pieces)
        self.scaled = self.lattice.scaled(model.weights)
        self.places: dict[bytes, int] = {}
        self.table = np.zeros((self.LIMIT, len(model.languages)))

    def total(self, counts: Counter[bytes]) -> np.ndarray:
        """Sum over a text's words."""
        total, words = np.zeros(len(self.model.languages)), list(counts)
        for at in range(0, len(words), self.LIMIT // 2):
            block = words[at : at + self.LIMIT // 2]
            new = [w for w in block if w not in self.places]
            if len(self.places) + len(new) > self.LIMIT:
                self.places.clear()
                new = block
            if new:
                texts = [w.decode("utf-8", "replace").lower() for w in new]
                scores = self.lattice.log_probabilities(texts, self.scaled)
                first = len(self.places)
                self.table[first : first + len(new)] = scores
                self.places.update(zip(new, range(first, first + len(new))))
            times = np.fromiter((counts[w] for w in block), float, len(block))
            total += times @ self.table[[self.places[w] for w in block]]
        return total


_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (its posterior probability) for each whole text.

    NULL texts and texts without a letter are ``und`` with score 0, as is everything if
    the model knows no language.  Columns of ``docs`` with the result's names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    held: list[_Scorer] = []

    def identify(data: bytes | None) -> tuple:
        if data is None or not shared.value.languages or not has_letter(data):
            return UNKNOWN, 0.0
        if not held:
            held.append(_Scorer(shared.value))
        z = shared.value.prior + held[0].total(Counter(words_of(data)))
        p = np.exp(z - z.max())
        return shared.value.languages[int(z.argmax())], float(p.max() / p.sum())

    fields = {"lang_pred": "string", "score": "double"}
    return with_fields(docs, text_function(identify, fields)(F.col(text)), fields)
