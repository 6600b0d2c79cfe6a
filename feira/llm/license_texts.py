"""License scans: texts matched against templates with optional and replaceable regions.

A template is the wording of a licence or notice.  ``[...]`` marks words that may
be missing, ``{n}`` stands for up to ``n`` words of any kind (names, years), and
``a|b`` allows either word.  Everything else is mandatory and has to match word
for word.  Each template is compiled to a token automaton; a text is read once,
and automata start only at words with which a template can begin.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import text_function, with_fields, words_of

#: Phrases that name a licence wherever they occur.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Notices and whole texts of public licences, as their publishers word them.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [version] 2 0 [the license]",
    "mit-notice": "released|licensed under the [terms of the] mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions "
    "the above copyright notice and this permission notice [including the next paragraph] shall be included in all "
    "copies or substantial portions of the software "
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and [non] noninfringement|infringement "
    "in no event shall {12} be liable for any claim damages or other liability whether in an action of contract tort "
    "or otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    "isc-text": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies "
    "the software is provided as is and {8} disclaims all warranties with regard to this software including all implied "
    "warranties of merchantability and fitness in no event shall {8} be liable for any special direct indirect or "
    "consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of "
    "contract negligence or other tortious action arising out of or in connection with the use or performance of this "
    "software",
    "gpl-notice": "[this {6} is] licensed under the gnu [lesser|affero] general public license [as published by the free "
    "software foundation] [either] version {2}",
    "cc-by": "licensed under [a] [the] cc|creative [commons] by|attribution [nc|noncommercial] [sa|sharealike] "
    "[nd|noderivatives] [4|3|2|1] [0|5] [international] [license]",
    "bsd-2-clause": "{bsd_conditions} {bsd_disclaimer}",
    "bsd-3-clause": "{bsd_conditions} [3] neither the name of {12} nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission {bsd_disclaimer}",
    "all-rights-reserved": "copyright [c] {8} all rights reserved",
}

#: Wording that several templates share, by the name that stands for it in braces.
SHARED_WORDING = {
    "bsd_conditions": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met "
    "[1] redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer "
    "[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_disclaimer": "this software is provided by {12} as is and any express or implied warranties including but not "
    "limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed "
    "in no event shall {12} be liable for any direct indirect incidental special exemplary or consequential damages "
    "including but not limited to procurement of substitute goods or services loss of use data or profits or business "
    "interruption however caused and on any theory of liability whether in contract strict liability or tort including "
    "negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of "
    "such damage",
}


@dataclass(frozen=True)
class TokenAutomaton:
    """States 0..final; moves on a word (None: any word) and moves without one."""

    moves: Sequence[Mapping[str | None, tuple[int, ...]]]
    free: Sequence[tuple[int, ...]]
    final: int
    mandatory: int

    def closure(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.free[waiting.pop()]:
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def match(self, words: Sequence[str], start: int) -> int | None:
        """End of the longest accepted run of words from ``start``, else None."""
        states, end = self.closure({0}), None
        for i in range(start, len(words) + 1):
            if self.final in states:
                end = i
            if i == len(words):
                break
            states = self.closure({t for s in states for w in (words[i], None) for t in self.moves[s].get(w, ())})
            if not states:
                break
        return end

    def first_words(self) -> set[str]:
        return {w for s in self.closure({0}) for w in self.moves[s]}


def compile_template(template: str) -> TokenAutomaton:
    """A token automaton for a template; its first mandatory or optional word has to be a plain word."""
    for name, wording in SHARED_WORDING.items():
        template = template.replace("{" + name + "}", wording)
    moves: list[dict[str | None, tuple[int, ...]]] = [{}]
    free: list[list[int]] = [[]]
    mandatory, opened = 0, []

    def step(words: Sequence[str | None]) -> None:
        moves.append({})
        free.append([])
        for word in words:
            moves[-2][word] = (len(moves) - 1,)

    for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if token == "[":
            opened.append(len(moves) - 1)
        elif token == "]":
            free[opened.pop()].append(len(moves) - 1)
        elif token[0] == "{":
            first = len(moves) - 1
            for _ in range(int(token[1:-1])):
                step([None])
            for state in range(first, len(moves) - 1):
                free[state].append(len(moves) - 1)
        else:
            step(token.split("|"))
            mandatory += not opened
    automaton = TokenAutomaton(moves, [tuple(f) for f in free], len(moves) - 1, mandatory)
    if None in automaton.first_words():
        raise ValueError(f"a template can't begin with a replaceable region: {template}")
    return automaton


@lru_cache(maxsize=8)
def _compiled(templates: tuple[tuple[str, str], ...]) -> dict[bytes, list[tuple[str, TokenAutomaton]]]:
    """Labels and automata by the words with which they begin."""
    by_word: dict[bytes, list[tuple[str, TokenAutomaton]]] = {}
    for label, template in templates:
        automaton = compile_template(template)
        for word in automaton.first_words():
            by_word.setdefault(word.encode(), []).append((label, automaton))
    return by_word


def _places(words: list[bytes], templates: tuple[tuple[str, str], ...]) -> list[tuple[int, str, int]]:
    """(start, label, mandatory words) of every place where a template is accepted."""
    by_word = _compiled(templates)
    found = []
    starts = by_word.keys() & set(words)
    if starts:
        texts = None
        for i, word in enumerate(words):
            if word in starts:
                texts = texts or [w.decode("utf-8", "replace") for w in words]
                found += [(i, label, a.mandatory) for label, a in by_word[word] if a.match(texts, i) is not None]
    return found


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
) -> DataFrame:
    """Add n_words, n_base, first_word, last_word, base_labels, labels and score for each whole text.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are the
    smallest and largest of their starts (words from 0).  ``base_labels`` has the labels
    of the phrases, ``labels`` those of the templates as well; both distinct, sorted and
    comma-joined.  ``score`` grows with the mandatory words of the longest wording
    accepted: 0 without any, towards 1 for a full licence text.

    NULL and empty texts have no words, no places and empty labels.  Every row is judged
    alone; columns of ``docs`` with the result's names are replaced.
    """
    base, wide = tuple(phrases.items()), tuple(templates.items())

    def scan(data: bytes | None) -> tuple:
        words = words_of(data)
        places, notices = _places(words, base), _places(words, wide)
        starts = [p[0] for p in places]
        longest = max((p[2] for p in places + notices), default=0)
        return (
            len(words),
            len(places),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted({p[1] for p in places})),
            ",".join(sorted({p[1] for p in places + notices})),
            longest / (longest + 2.0),
        )

    fields = {
        "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
        "base_labels": "string", "labels": "string", "score": "double",
    }
    return with_fields(docs, text_function(scan, fields)(F.col(text)), fields)
