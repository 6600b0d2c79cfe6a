"""Toxicity: a weighted finite-state grammar over clauses.

Five small transducers read a clause word by word: insults, threats, targets
("you", "they"), negation and reported speech.  Composed, they score the clause,
not its words: an insult weighs more if it is aimed at somebody, and less if it is
negated or quoted from others.  A document's clauses add up, and a logistic curve
turns sum and density into a score.

The insults and their weights are learned from labelled documents: words, and
stems with several endings, that toxic documents use far more often.  The other
word lists are short and public, for English, French, German and Spanish.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import text_function, with_fields, words_of

#: Insults known before any label is seen.
INSULTS = (
    "idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting",
    "crétin", "imbécile", "connard", "dummkopf", "arschloch", "abschaum", "idiota", "imbécil", "estúpido",
)
THREATS = ("kill", "hurt", "beat", "destroy", "tuer", "frapper", "töten", "umbringen", "matar", "golpear")
TARGETS = ("you", "your", "youre", "he", "she", "they", "toi", "tu", "vous", "du", "ihr", "dich", "tú", "usted", "ustedes", "ellos")
NEGATIONS = ("not", "never", "no", "isn", "aren", "ne", "pas", "jamais", "nicht", "kein", "keine", "nie", "nunca", "jamás")
REPORTS = ("said", "says", "called", "calls", "quoted", "dit", "appelé", "sagte", "nannte", "dijo", "llamó")

#: How a clause changes the weight of what it says.
AIMED, NEGATED, REPORTED = 1.25, 0.5, 0.7
THREAT_WEIGHT = 2.0
NEGATION_REACH = 3

_CLAUSE_ENDS = re.compile(rb"[.!?;:\n]+")


@dataclass(frozen=True)
class ToxicGrammar:
    """Weights of insulting words and stems, and the curve from sums to scores."""

    words: Mapping[str, float]
    stems: Mapping[str, float]
    bias: float = -2.0
    total: float = 1.0
    density: float = 0.0

    def weight(self, word: str) -> float:
        known = self.words.get(word)
        if known is None and self.stems:
            known = next((self.stems[word[:k]] for k in range(3, len(word) + 1) if word[:k] in self.stems), None)
        return known or 0.0


class _Symbols(dict):
    """Input symbol and weight of each word, found once per word; None for words without a role."""

    LIMIT = 300_000

    def __init__(self, grammar: ToxicGrammar) -> None:
        roles = {"threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS}
        self.roles = {w.encode(): (role, THREAT_WEIGHT) for role, words in roles.items() for w in words}
        self.grammar = grammar
        super().__init__(self.roles)

    def __missing__(self, word: bytes) -> tuple[str, float] | None:
        if len(self) >= self.LIMIT:
            self.clear()
            self.update(self.roles)
        weight = self.grammar.weight(word.decode("utf-8", "replace").lower())
        symbol = self[word] = ("insult", weight) if weight else None
        return symbol


def clause_score(symbols: list[tuple[int, str, float]]) -> float:
    """Weight of a clause from its symbols (place, role, weight), in order.

    State: whether a target and a reporting verb were read, and how far the last
    negation reaches.  A threat counts only with a target.
    """
    aimed = reported = False
    negated_until = -1
    insults = threats = 0.0
    for place, role, weight in symbols:
        if role == "insult":
            insults += weight * (NEGATED if place <= negated_until else 1.0) * (REPORTED if reported else 1.0)
        elif role == "threat":
            threats += weight * (NEGATED if place <= negated_until else 1.0) * (REPORTED if reported else 1.0)
        elif role == "target":
            aimed = True
        elif role == "negation":
            negated_until = place + NEGATION_REACH
        else:
            reported = True
    return insults * (AIMED if aimed else 1.0) + (threats if aimed else 0.0)


def clause_sums(text: bytes | None, symbols: _Symbols) -> tuple[float, int, int]:
    """Sum of the clause weights, number of matched clauses and number of words."""
    total, matched, n = 0.0, 0, 0
    for clause in _CLAUSE_ENDS.split(text or b""):
        words = words_of(clause)
        n += len(words)
        found = [(i, *s) for i, s in enumerate(map(symbols.__getitem__, words)) if s]
        if found and (score := clause_score(found)):
            total += score
            matched += 1
    return total, matched, n


def _curve_inputs(total: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(total), np.log1p(total), np.log1p(1000 * total / np.maximum(n, 50))], axis=-1)


def score_toxicity(docs: DataFrame, grammar: ToxicGrammar, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add score (0 to 1), predicted (1 from ``threshold`` on) and toxic_clauses for each whole text.

    Only the text decides.  NULL and empty texts get the score of a text without any
    match.  Columns of ``docs`` with the result's names are replaced.
    """
    weights = np.array([grammar.bias, grammar.total, grammar.density])
    held: list[_Symbols] = []

    def score(data: bytes | None) -> tuple:
        if not held:
            held.append(_Symbols(grammar))
        total, matched, n = clause_sums(data, held[0])
        z = float(_curve_inputs(np.float64(total), np.float64(n)) @ weights)
        value = float(1 / (1 + np.exp(-np.clip(z, -40, 40))))
        return value, int(value >= threshold), matched

    fields = {"score": "double", "predicted": "int", "toxic_clauses": "bigint"}
    return with_fields(docs, text_function(score, fields)(F.col(text)), fields)


def _bounded_sample(labelled: DataFrame, id: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of the id, so that repeats and reruns choose alike."""
    n = labelled.count()
    return labelled if n <= most else labelled.where(F.pmod(F.xxhash64(id), F.lit(n)) < most)


def learn_grammar(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    learn_from: Column | None = None,
    most_documents: int = 8000,
) -> ToxicGrammar:
    """Learn insulting words, stems and the score's curve from labelled documents.

    ``learn_from`` selects rows of ``labels``.  The fit uses a sample of about
    ``most_documents`` labelled documents, which also bounds the words and stems found.
    A document with contradicting labels counts as toxic.  Without labels of both
    kinds, the grammar is the built-in one.
    """
    chosen = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
    if learn_from is not None:
        chosen = chosen.where(learn_from)
    chosen = _bounded_sample(chosen.groupBy(id).agg(F.max(label).cast("int").alias("toxic")), id, most_documents)
    sample = docs.select(id, F.col(text).cast("binary").alias("data")).join(F.broadcast(chosen), id).drop(id).checkpoint()

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean, n = Counter(), Counter(), [0, 0]
        for batch in batches:
            for data, is_toxic in zip(batch.column("data"), batch.column("toxic").to_pylist()):
                (toxic if is_toxic else clean).update(set(words_of(data.as_py())))
                n[is_toxic] += 1
        words = [*(toxic | clean), b""]  # the empty word carries the number of documents
        toxic[b""], clean[b""] = n[1], n[0]
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([w.decode("utf-8", "replace").lower() for w in words], pa.string()),
            "toxic": pa.array([toxic[w] for w in words], pa.int64()),
            "clean": pa.array([clean[w] for w in words], pa.int64()),
        })

    counts = (
        sample.mapInArrow(document_counts, "word string, toxic bigint, clean bigint")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .checkpoint()
    )
    totals = counts.where("word = ''").first()
    if not totals or not totals["toxic"] or not totals["clean"]:
        return ToxicGrammar({w: 2.0 for w in INSULTS}, {})

    smooth = 0.5
    odds = F.log((F.col("toxic") + smooth) / (totals["toxic"] + 1)) - F.log((F.col("clean") + smooth) / (totals["clean"] + 1))

    def clear_entries(table: DataFrame, key: str) -> dict[str, float]:
        found = table.withColumn("weight", odds).where("toxic >= 3 AND weight >= 2").select(key, "weight")
        return {r[key]: r["weight"] for r in found.collect()}

    stems = (
        counts.where("length(word) >= 4")
        .select("word", "toxic", "clean", F.explode(F.sequence(F.lit(3), F.least(F.length("word") - 1, F.lit(8)))).alias("k"))
        .groupBy(F.expr("left(word, k)").alias("stem"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_if(F.col("toxic") > 0).alias("endings"), F.max("toxic").alias("most"))
        .where("endings >= 4 AND toxic >= 8 AND 2 * most <= toxic")  # not just one word and its neighbours
    )
    words = {w: 2.0 for w in INSULTS} | clear_entries(counts.where("word <> ''"), "word")
    grammar = ToxicGrammar(words, clear_entries(stems, "stem"))
    return _fit_curve(sample, grammar)


def _fit_curve(sample: DataFrame, grammar: ToxicGrammar) -> ToxicGrammar:
    """Logistic regression of the labels on sum and density of the clause weights, over the bounded sample."""
    held: list[_Symbols] = []

    def sums(data: bytes | None) -> tuple:
        if not held:
            held.append(_Symbols(grammar))
        total, _, n = clause_sums(data, held[0])
        return total, n

    fields = {"total": "double", "n": "bigint"}
    rows = with_fields(sample, text_function(sums, fields)(F.col("data")), fields).select("toxic", "total", "n").collect()
    y, total, n = (np.array([r[i] for r in rows], float) for i in range(3))
    x, w = _curve_inputs(total, n), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 0.1, 0.1])
        w += np.linalg.solve(hessian, x.T @ (y - p) - np.array([1e-3, 0.1, 0.1]) * w)
    return ToxicGrammar(grammar.words, grammar.stems, *map(float, w))
