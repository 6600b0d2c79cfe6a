"""Each text operator against a plain version of the same rules, on small rows made up here.

Texts with personal data, insults or licence notices are invented for these tests.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from feira.llm import benchmark_overlap, license_texts, personal_data, queries, quality_lines
from feira.llm.fingerprints import simhash
from feira.llm.languages import identify_languages, learn_languages, load_vocabulary
from feira.llm.piece_codec import Memory, PieceCodec, decode_texts, encode_texts
from feira.llm.simhash_groups import SMALL_ENTRY, simhash_groups
from feira.llm.toxicity import INSULTS, ToxicGrammar, _Symbols, clause_sums, learn_grammar, score_toxicity
from feira.llm.url_templates import judge_urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, n_words string"  # n_words clashes with a result


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def odd_texts():
    """Empty, missing, long, repeated and tied texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    texts = [None, "", " ", "\n\n", "one", "ß😀 Ünïcode", passage, passage + " End.", f"Before {passage} after", "x " * 30_000]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    return [*texts, texts[-1], texts[-1]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 2}" if i % 5 else None, "kept out") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", "s1", None)], SCHEMA)


@pytest.fixture(scope="module")
def model_file():
    return queries.piece_model_file()


def test_url_rules_and_templates(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?q#f", "http://a.example.com/en/1", "http://b.com",
            "http://x.net/es/9", "http://x.org/en/1/", "ftp://x.net#frag", "http://notexample.com/en/1"]
    urls += [f"http://shop.org/item/{i}" for i in range(30)] + [f"http://shop.org/ad/{i}" for i in range(30)]
    rows = [(i, u, None if u is None or "shop" not in u else "item" in u if i % 3 else None) for i, u in enumerate(urls)]
    table = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    found = {r["page_id"]: r for r in judge_urls(table).collect()}
    assert len(found) == len(urls)
    assert (found[0]["host"], found[0]["path"], found[0]["rule"]) == ("", "", None)
    assert (found[4]["host"], found[4]["path"], found[4]["rule"], found[4]["verdict"]) == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert [found[i]["rule"] for i in (5, 6, 7, 8, 9, 10)] == ["example.com/en/", None, "net/es/", None, None, "com/"]
    by_label = {r["url"]: r for r in judge_urls(table, rules=(), wanted="good").where("host = 'shop.org'").collect()}
    assert {r["template"] for r in by_label.values()} == {"/item/*", "/ad/*"}
    assert all((r["verdict"] == "allow") == ("item" in u) for u, r in by_label.items())


def test_licences_against_plain_search(docs, spark):
    notices = ["Released under the MIT License. The mit, license!", "Licensed under the Apache License, Version 2.0.",
               "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
               "permission granted", "licensed under the"]
    table = docs.unionByName(spark.createDataFrame([(900 + i, t, "s", "") for i, t in enumerate(notices)], SCHEMA))
    rows = license_texts.scan_licenses(table).collect()
    for row in rows:
        w = words(row["text"])
        places = [(i, k) for k, p in license_texts.PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert row["n_words"] == len(w) and row["n_base"] == len(places)
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({k for _, k in places}))
    labels = {r["doc_id"]: r["labels"] for r in rows if (r["doc_id"] or 0) >= 900}
    assert labels == {900: "mit,mit-notice", 901: "apache,apache-2.0", 902: "gpl,gpl-notice", 903: "cc-by", 904: "", 905: ""}


def test_template_regions():
    automaton = license_texts.compile_template("copyright [c] {2} all|some rights")
    ends = [automaton.match(t.split(), 0) for t in ("copyright all rights", "copyright c 2020 acme some rights now", "copyright a b c all rights")]
    assert ends == [3, 6, None]


#: The published wording, with a made-up holder.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL EXAMPLE
WORKS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_licence_texts_match_as_a_whole_or_not_at_all(spark):
    third = BSD_TEXT[BSD_TEXT.index("3. Neither") : BSD_TEXT.index("THIS SOFTWARE IS")]
    texts = {
        f"Copyright (c) 2020 Somebody\n\n{MIT_TEXT}\nmore": "mit-text",
        MIT_TEXT.replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "Example Works"): "mit-text",
        MIT_TEXT.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for good only.\nTHE SOFTWARE IS PROVIDED"): "",
        MIT_TEXT[:300] + " except that it shall never be used or sold": "",
        BSD_TEXT: "bsd-3-clause",
        BSD_TEXT.replace(third, ""): "bsd-2-clause",
        BSD_TEXT.replace("must retain", "may retain"): "",
    }
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["labels"] for r in license_texts.scan_licenses(table).collect()} == texts
    assert license_texts.scan_licenses(table.where("false")).count() == 0


def test_checked_personal_data_and_redaction(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
                "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def passes(kind, value):
        digits = re.sub("[^0-9]", "", value)
        total = sum((2 * int(c) - 9 * (c > "4") if i % 2 else int(c)) for i, c in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    texts = [None, "", "a@b.c@d.e a@b.com%x@y.z", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.4", "9" * 50_000, "1." * 9_000, "é😀 4111 1111 1111 1111x",
             "+1 (017) 555-7713 and +123", "a" * 50_000 + "@", "card 4111-1111-1111-1112", "call 555-123-4567", 'token = "0123456789abcdef0123"']
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r["doc_id"]: r for r in rows.withColumn("redacted", personal_data.redact(F.col("text"), F.col("spans"))).collect()}
    for i, text in enumerate(texts):
        plain = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "") if passes(k, m[0])]
        assert [(s["kind"], s["start"], s["stop"]) for s in found[i]["checked"]] == plain
    assert found[0]["redacted"] is None and found[7]["redacted"] == "<PHONE> and +123"
    assert found[10]["redacted"] == "call <PHONE>" and found[11]["redacted"] == '<SECRET>"'


def test_clauses_decide_toxicity():
    grammar = _Symbols(ToxicGrammar({"idiot": 2.0}, {"grumb": 1.0}))
    weigh = lambda text: clause_sums(text.encode(), grammar)[0]
    assert weigh("you idiot") > weigh("idiot") > weigh("he said idiot") / 1.25 > 0
    assert weigh("this is not an idiot") < weigh("this is an idiot")
    assert weigh("Grumbler. grumbing") == 2.0 and weigh("grum") == 0
    assert weigh("kill the lights") == 0 < weigh("i will kill you")


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(400)]
    rude = [f"zork{a}{b}" for a in "aeiou" for b in "lmnr"]  # stands for insults that no list has
    rows = []
    for i in range(600):
        toxic = int(i % 4 == 0)
        rows.append((i, " ".join(rng.choices(plain, k=60) + rng.choices(rude, k=4 * toxic)), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = learn_grammar(table.drop("toxic"), table.select("doc_id", "toxic"), learn_from=F.col("doc_id") % 5 != 0)
    held_out = score_toxicity(table, grammar).where("doc_id % 5 = 0").collect()
    assert sum(r["predicted"] == r["toxic"] for r in held_out) / len(held_out) > 0.95
    assert all(0 <= r["score"] <= 1 for r in held_out) and set(INSULTS) <= set(grammar.words)


def plain_groups(rows, distance):
    """Smallest id reachable over all pairs of fingerprints."""
    prints = sorted({f for _, f in rows})
    parent = {f: f for f in prints}

    def find(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for i, a in enumerate(prints):
        for b in prints[i + 1 :]:
            if (a ^ b).bit_count() <= distance:
                parent[find(b)] = find(a)
    smallest = {}
    for i, f in rows:
        smallest[find(f)] = min((x for x in (i, smallest.get(find(f))) if x is not None), default=None)
    return collections.Counter((i, f, smallest[find(f)]) for i, f in rows)


def test_simhash_groups_against_all_pairs(spark, docs):
    rng = random.Random(1)
    base = [f"w{rng.randint(0, 9999)}" for _ in range(160)]
    copies = [" ".join(w if rng.random() > 0.012 else "new" for w in base) for _ in range(12 * SMALL_ENTRY)]
    table = docs.unionByName(spark.createDataFrame([(1000 + i, t, "s", "") for i, t in enumerate(copies)], SCHEMA))
    rows = [(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash_groups(table).collect()]
    assert collections.Counter(rows) == plain_groups([r[:2] for r in rows], 4)
    assert dict((r[0], r[1]) for r in rows)[1] == 0 == simhash(None, 4)


def test_every_way_of_linking_gives_the_same_groups(spark, docs, monkeypatch):
    expected = collections.Counter(map(tuple, simhash_groups(docs).collect()))
    monkeypatch.setattr("feira.llm.simhash_groups.SMALL_ENTRY", 1)
    assert collections.Counter(map(tuple, simhash_groups(docs).collect())) == expected
    monkeypatch.setattr("feira.llm.simhash_groups.CROWDED_ENTRY", 1)
    assert collections.Counter(map(tuple, simhash_groups(docs).collect())) == expected


def test_languages_on_held_out_documents(spark, model_file):
    rng = random.Random(4)
    stems = {"en": ["the", "ing", "and", "sh", "tion"], "de": ["sch", "ein", "ung", "ich", "der"]}
    make = lambda of: " ".join("".join(rng.choices(stems[of], k=rng.randint(1, 12))) for _ in range(25))
    rows = [(i, make(of), of) for i in range(200) for of in stems]
    table = spark.createDataFrame([*rows, (1, "123 !?", "en"), (2, None, "de")], "doc_id long, text string, lang string")
    model = learn_languages(table, load_vocabulary(model_file), learn_from=F.col("doc_id") % 4 != 2)
    found = identify_languages(table, model).collect()
    assert {r["lang_pred"] for r in found if r["text"] in (None, "123 !?")} == {"und"}
    held_out = [r for r in found if r["doc_id"] % 4 == 2 and r["text"]]
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) / len(held_out) > 0.98


def test_forward_sum_equals_all_segmentations():
    from feira.llm.languages import PieceLattice

    pieces = ["a", "b", "ab", "ba", "aba"]
    lattice, weights = PieceLattice(pieces), np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.0]])
    probability = dict(zip(pieces, weights[:, 0]))

    def total(word):
        return sum(probability.get(word[:k], 0) * total(word[k:]) for k in range(1, len(word) + 1)) if word else 1.0

    texts = ["a", "abab", "bbaba", "abaabba"]
    got = np.exp(lattice.log_probabilities(texts, lattice.scaled(weights)))[:, 0]
    assert got == pytest.approx([total(t) for t in texts])


def test_long_words_are_scored_over_all_segmentations():
    from feira.llm.languages import PieceLattice

    rng = random.Random(3)
    pieces = ["a", "b", "ab", "ba", "aba", "bbabb"]
    lattice, weights = PieceLattice(pieces), np.array([[0.01, 0.3], [0.02, 0.1], [0.003, 0.1], [0.1, 0.1], [0.05, 0.1], [0.1, 0.2], [1e-5, 1e-5]])
    texts = ["".join(rng.choices("ab", k=n)) for n in (100, 3, 24, 25, 48, 700)] + ["ab" * 20 + "é" * 30 + "ba" * 9, ""]
    got = lattice.log_probabilities(texts, lattice.scaled(weights))
    for text, found in zip(texts, got):
        for of in range(2):
            sums = [1.0] + [0.0] * len(text)  # plain sums over segmentations, in exact fractions
            sums = list(map(Fraction, sums))
            for end in range(1, len(text) + 1):
                sums[end] = sums[end - 1] * Fraction(weights[-1, of])
                for piece, weight in zip(pieces, weights[:, of]):
                    if text[:end].endswith(piece):
                        sums[end] += sums[end - len(piece)] * Fraction(weight)
            total = sums[-1]
            assert found[of] == pytest.approx(math.log(total.numerator) - math.log(total.denominator), abs=1e-6)


def test_language_model_is_the_same_for_any_partitions(spark, model_file):
    rows = [(f"the thing and the {'other ' * (i % 40)}thing", "en") for i in range(90)] + [("der die das und " * 30, "de")] * 9
    table = spark.createDataFrame(rows, "text string, lang string")
    one, many = (learn_languages(table.repartition(n), load_vocabulary(model_file)) for n in (1, 8))
    assert one.languages == many.languages and np.array_equal(one.weights, many.weights) and np.array_equal(one.prior, many.prior)


@pytest.mark.parametrize("block_chars", [benchmark_overlap.BLOCK_CHARS, 1500])
def test_benchmark_overlap_against_plain_windows(spark, docs, block_chars):
    texts = odd_texts()
    items = [(1, texts[6]), (2, "Odd, short item"), (3, None), (4, ""), (10, texts[6]), (None, texts[20])]
    table = docs.unionByName(spark.createDataFrame([(70_000, "an ODD short, item. odd short item!", "", "")], SCHEMA))
    rows = benchmark_overlap.find_overlaps(table, spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars).collect()
    assert len(rows) == table.count()
    for row in rows:
        w, hit, ids = words(row["text"]), set(), set()
        for item, text in items:
            v = words(text)
            for window in {tuple(v[i : i + 10]) for i in range(max(len(v) - 9, 1))} if v else ():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        ids |= {str(item)} - {"None"}
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == (len(w), sorted(hit), sorted(ids))


def test_hit_spans_cut_the_original_text(spark):
    table = spark.createDataFrame([(1, "É: the Odd, SHORT item; yes")], "doc_id long, text string")
    items = spark.createDataFrame([(2, "odd short item")], "item_id long, text string")
    row = benchmark_overlap.hit_spans(benchmark_overlap.find_overlaps(table, items)).first()
    start, end = row["hit_spans"]
    assert row["text"][start:end] == "Odd, SHORT item"


def test_codec_equals_the_library(spark, docs, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as f:
        codec = PieceCodec(f.read())
    rng = random.Random(7)
    letters = "abcdefgh ijklmno prst  .,!?É ñ▁\n0123456789😀"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)] + [" " * k + "ab" + " " * (k % 7) for k in range(60)]
    texts += ["".join(rng.choices(list(codec.ids), k=rng.randint(1, 10))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text) and codec.decode(ids) == library.decode(ids)
    for row in decode_texts(encode_texts(docs, model_file), model_file).collect():
        assert row["token_ids"] == library.encode(row["text"] or "") and row["decoded"] == (row["text"] or "")


def test_frequent_words_stay_remembered_among_many_rare_ones():
    memory = Memory(100)
    for i in range(1_000):  # made-up words
        memory[f"rare{i}"] = i
        if memory["often"] is None:
            assert i == 0
            memory["often"] = -1
    assert len(memory) + len(memory.older) <= 100 and memory["rare1"] is None and memory["rare999"] == 999


def test_quality_statistics_against_plain_counts(spark, docs):
    more = ["a b c d e f g h " * 4, "line one\nline one\n \nline two", "#* x $%&|<>", "aa bb cc dd ee ff gg hh ii aa bb cc dd ee ff gg hh"]
    table = docs.unionByName(spark.createDataFrame([(800 + i, t, "s", "") for i, t in enumerate(more)], SCHEMA))
    rows = quality_lines.judge_quality(table).collect()
    assert len(rows) == table.count()
    for row in rows:
        text = row["text"] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places = collections.defaultdict(list)
        for i in range(len(w) - 7):
            places[tuple(w[i : i + 8])].append(i)
        covered = {j for starts in places.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
        plain = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == plain
        assert row["base_failed"] == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (row["base_failed"] and row["kept"])


def test_frequent_lines_deplete_documents_of_their_host(spark):
    body = lambda i: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{j:c}" for j in range(97, 122))
    notice = "All of this is the same long notice on every page of the host " * 3
    rows = [(i, f"{notice}\n{body(i)[:60]}", "h1") for i in range(12)] + [(50 + i, body(i), "h2") for i in range(12)]
    rows += [(100, f"{notice}\n{body(99)[:60]}", "h2")]
    kept = {r["doc_id"]: r["kept"] for r in quality_lines.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=10, max_boilerplate=0.6, max_repeat_percent=100).collect()}
    assert not any(kept[i] for i in range(12)) and all(kept[i] for i in kept if i >= 50)


def test_frequent_lines_depend_on_the_size_of_the_host(spark):
    """Made-up hosts: a notice on all 40 texts of one, a sentence on 1,100 of 12,000 texts of the other."""
    rows = [(i, f"the same notice\nown text {chr(97 + i % 26) * (1 + i // 26)}", "small") for i in range(40)]
    name = lambda i: "".join(chr(97 + int(c)) for c in str(i))
    rows += [(100 + i, f"{'an ordinary sentence' if i < 1100 else 'x' + name(i)}\n{name(i)}", "large") for i in range(12_000)]
    judged = quality_lines.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {(r["source"], r["boilerplate_chars"]): r["count"] for r in judged.groupBy("source", "boilerplate_chars").count().collect()}
    assert found == {("small", len("thesamenotice")): 40, ("large", 0): 12_000}


@pytest.mark.parametrize("most_broadcast", [quality_lines.MOST_BROADCAST_LINES, 0])
def test_clean_texts_and_verdicts_against_plain_removal(spark, monkeypatch, most_broadcast):
    """Made-up hosts whose texts mix own lines with notices, some of them repeated within a text."""
    monkeypatch.setattr(quality_lines, "MOST_BROADCAST_LINES", most_broadcast)
    rng = random.Random(8)
    own = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(3, 30)))
    notices = ["  Page 12 of the SAME shop ", "all rights are kept by the people who run this shop\t", "menu"]
    texts = [None, "", "\n", " \n menu", *notices]
    for _ in range(80):
        lines = [own() for _ in range(rng.randint(1, 3))] + rng.choices(notices, k=rng.randint(0, 9)) + [""] * rng.randint(0, 2)
        texts.append("\n".join(rng.sample(lines, len(lines))))
    rows = [(i, t, rng.choice(["h1", "h2", None]), "theirs") for i, t in enumerate(texts)]
    rows += [(1000 + i, "one copied line of many copies\n" + texts[-1], "h1", "") for i in range(40)]
    judged = quality_lines.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string, clean_text string"),
        max_documents=3, max_share=0.2, max_boilerplate=0.5,
    ).collect()
    assert len(judged) == len(rows)

    normal = lambda line: re.sub("[0-9]", "0", line.lower()).strip(" \t\n\x0b\x0c\r")
    by_host = collections.defaultdict(set)
    for _, t, host, _ in rows:
        if t is not None:
            by_host[host].add(t)
    frequent = {}
    for host, different in by_host.items():
        counts = collections.Counter(line for t in different for line in {normal(x) for x in t.split("\n")} if line)
        frequent[host] = {line for line, n in counts.items() if n > 3 and n > 0.2 * len(different)}
    assert all(frequent.values())
    solid = lambda t: len(re.sub(r"[\x20\x09-\x0D]", "", t or ""))
    for row in judged:
        t = row["text"]
        clean = None if t is None else "\n".join(x for x in t.split("\n") if normal(x) not in frequent[row["source"]])
        assert row["clean_text"] == clean
        assert row["boilerplate_chars"] == solid(t) - solid(clean)
        assert row["kept"] == (not row["base_failed"] and solid(t) - solid(clean) <= 0.5 * solid(t))
    assert {r["kept"] for r in judged if not r["base_failed"]} == {True, False}


def test_text_queries_return_a_row_for_each_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (queries.license_report, queries.benchmark_contamination, queries.near_duplicate_groups, queries.quality_verdicts,
                  queries.toxicity_scores, queries.document_languages, queries.token_round_trip, queries.personal_data_report):
        assert query(spark, folder).count() == n
    assert queries.url_verdicts(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
