"""Ranked search, dataset manifest and text likelihood against plain versions, on rows made up here."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from feira.llm.dataset_manifest import verify_rows
from feira.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, item string"  # the last two clash with results


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def make_rows():
    """Rows with missing, empty, long, repeated and tied texts; one language holds most rows, one a single row."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abCdeé", k=rng.randint(1, 6))) for _ in range(60)]
    texts = [None, "", " \n", "!?", "one", "ß😀 Ünïcode", "long " * 5_000, "x" * 3_000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 40))) + "." for _ in range(90)]
    texts += [texts[-1]] * 3
    langs = [None, "fr", "fr", *["en"] * (len(texts) - 4), "zz"]
    rows = [(i * 3 % 101, t, lang, i if i % 4 else None, "s", "i") for i, (t, lang) in enumerate(zip(texts, langs))]
    return [*rows, rows[9], rows[9], (None, texts[12], "en", None, None, None)], words


ROWS, WORDS = make_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


def plain_search(items, k):
    counts = [collections.Counter(TERM.findall(lower(r[1]))) for r in ROWS]
    held = [c for c in counts if c]
    n_docs, n_terms = len(held), sum(c.total() for c in held)
    df = collections.Counter(t for c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for row, c in zip(ROWS, counts):
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(TERM.findall(lower(text))) if c[t]
            )
            if score > 0:
                scores.append((-score, row[0] is None, row[0] or 0, row[0]))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("block_chars", [4_000_000, 150])
def test_search_equals_a_plain_ranking(spark, docs, block_chars):
    items = [(i, " ".join(WORDS[i : i + 5]).upper()) for i in range(12)]
    items += [(20, None), (21, ""), (22, "nowhere"), (None, WORDS[3]), (23, f"{WORDS[4]} {WORDS[4]}, one")]
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    found = search_documents(docs, table, k=4, block_chars=block_chars)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(items, 4)
    assert search_documents(docs.where("false"), table).count() == 0 == search_documents(docs, table.where("false")).count()


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, columns=("doc_id", "lang", "text")):
    values = dict(zip(("doc_id", "text", "lang"), row))
    return sha(*["-" if values[c] is None else f"{len(str(values[c]).encode())}:{values[c]}" for c in columns])


def climb(nodes, at, arity, digest):
    """Root of a run of nodes, the other nodes met on the way from ``at``, and where ``digest`` leads instead."""
    proof = []
    while len(nodes) > 1:
        start = at - at % arity
        run = nodes[start : start + arity]
        proof += run[: at - start] + run[at - start + 1 :]
        digest = sha(*run[: at - start], digest, *run[at - start + 1 :])
        nodes = [sha(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        at //= arity
    return nodes[0], proof, digest


@pytest.mark.parametrize("arity", [8, 2])
def test_manifest_equals_a_plain_tree(docs, arity):
    changed = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    present = {"text": F.when(changed, F.lower("text")).otherwise(F.col("text"))}
    found = verify_rows(docs, ["doc_id", "lang", "text"], present, arity=arity)

    groups = collections.defaultdict(list)
    for row in ROWS:
        now = (row[0], row[1].lower() if row[1] and row[0] is not None and row[0] % 2 == 0 else row[1], row[2])
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row), leaf(now), row[0]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = []
    for g in order:
        groups[g].sort()
        subroots.append(climb([r[2] for r in groups[g]], 0, arity, "")[0])
    want = []
    for place, g in enumerate(order):
        for at, (*_, stored, now, id) in enumerate(groups[g]):
            subroot, proof, folded = climb([r[2] for r in groups[g]], at, arity, now)
            root, above, folded = climb(subroots, place, arity, folded)
            want.append((id, stored, subroot, root, sha(*proof, *above), folded, folded == root))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert {w[-1] for w in want} == {True, False}


def test_manifest_of_no_row_and_of_one(docs):
    assert verify_rows(docs.where("false"), ["doc_id"]).count() == 0
    one = verify_rows(docs.where("lang = 'zz'"), ["doc_id", "text"]).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified and one.proof_sha256 == sha("")


def plain_likelihood(texts, learned, order):
    """Prediction by partial matching with plain dictionaries: log10 probability of each text."""
    seen = collections.defaultdict(collections.Counter)

    def steps(text):
        coded = b" " * order + b" ".join([*lower(text).encode().split(), b"\n"])
        yield from ((coded[i - order : i], coded[i]) for i in range(order, len(coded)))

    for text in learned:
        for context, byte in steps(text):
            for k in range(order + 1):
                seen[context[k:]][byte] += 1

    def price(context, byte):
        total, excluded = 0.0, set()
        for k in range(order + 1):
            left = {b: n for b, n in seen[context[k:]].items() if b not in excluded}
            if byte in left:
                return total + math.log10((2 * left[byte] - 1) / (2 * sum(left.values())))
            if left:
                total += math.log10(len(left) / (2 * sum(left.values())))
                excluded |= left.keys()
        return total - math.log10(256 - len(excluded))

    return [sum(price(*s) for s in steps(text)) for text in texts]
