"""Licence wording by template matching: templates compile to token automata, which run from every possible start.

A template is the mandatory wording, in words, with two kinds of markup: `[...]` encloses wording that may be left out,
and `{n}` stands for up to n words of any kind, such as a name or a version.  A place matches if every mandatory word
stands there exactly, in order and without others between.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.llm.batches import slices

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # of lowered UTF-8: digits, letters, and all beyond ASCII
MARKUP = re.compile(r"\[|\]|\{\d+\}|[^\s\[\]{}]+")

#: Phrases that point to a licence or a claim of rights.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Licence notices with their optional and replaceable parts.
NOTICES = {
    "apache-notice": "licensed under the apache license [version {2}]",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted "
                      "provided that the following conditions are met",
    "cc-notice": "licensed under [a] [the] cc by [nc] [sa] [nd] [{2}]",
    "copyright-notice": "copyright [c] {8} all rights reserved",
    "gpl-notice": "licensed under the [terms of the] gnu [lesser] [affero] general public license [version {2}]",
    "mit-notice": "under the [terms of the] mit license",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                      "associated documentation files [the software] to deal in {1} software without restriction",
}

#: Whole licences.  Copyright holders and titles stand before them; names within are replaceable.
LICENCES = {
    "bsd-licence": """
        redistribution and use in source and binary forms with or without modification are permitted provided that the following
        conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the
        following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and
        the following disclaimer in the documentation and or other materials provided with the distribution [[3] neither the name of
        {12} nor the names of its contributors may be used to endorse or promote products derived from this software without specific
        prior written permission] this software is provided by {8} as is and any express or implied warranties including but not
        limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall
        {8} be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to
        procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any
        theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of
        the use of this software even if advised of the possibility of such damage""",
    "isc-licence": """
        permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided
        that the above copyright notice and this permission notice appear in all copies the software is provided as is and {8}
        disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no
        event shall {8} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from
        loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in
        connection with the use or performance of this software""",
    "mit-licence": """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
        the software to deal in the software without restriction including without limitation the rights to use copy modify merge
        publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do
        so subject to the following conditions the above copyright notice and this permission notice [including the next paragraph]
        shall be included in all copies or substantial portions of the software the software is provided as is without warranty of any
        kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and
        noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other liability whether
        in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings
        in the software""",
}


class Automaton:
    """States of one template: `step` gives the states after a word, `accepts` tells whether a match may end."""

    def __init__(self, template: str):
        self.words: list[dict[bytes, int]] = [{}]  # by state: the state after a word
        self.any: list[int | None] = [None]  # by state: the state after whatever word
        self.free: list[list[int]] = [[]]  # by state: states reached without a word
        at, opened = 0, []
        for part in MARKUP.findall(template.lower()):
            if part == "[":
                opened.append(at)
            elif part == "]":
                at = self._new(at)
                self.free[opened.pop()].append(at)
            elif part[0] == "{":
                skipped = [at]
                for _ in range(int(part[1:-1])):
                    self.any[at] = at = self._new()
                    skipped.append(at)
                at = self._new(*skipped)
            else:
                new = self._new()
                self.words[at][part.encode()] = new
                at = new
        self.end = at
        self.start = self._reach({0})
        if any(self.any[s] is not None for s in self.start) or self.end in self.start:
            raise ValueError(f"a template must start with a mandatory word: {template!r}")

    def _new(self, *before: int) -> int:
        self.words.append({})
        self.any.append(None)
        self.free.append([])
        for s in before:
            self.free[s].append(len(self.free) - 1)
        return len(self.free) - 1

    def _reach(self, states: set[int]) -> frozenset[int]:
        found, queue = set(states), list(states)
        while queue:
            for s in self.free[queue.pop()]:
                if s not in found:
                    found.add(s)
                    queue.append(s)
        return frozenset(found)

    def first_words(self) -> set[bytes]:
        return {w for s in self.start for w in self.words[s]}

    def match(self, words: list[bytes], at: int) -> int:
        """Number of words of the longest match that starts at word `at`; 0 if there is none."""
        states, longest = self.start, 0
        for n in range(at, len(words)):
            after = {self.words[s][words[n]] for s in states if words[n] in self.words[s]}
            after |= {self.any[s] for s in states if self.any[s] is not None}
            if not after:
                break
            states = self._reach(after)
            if self.end in states:
                longest = n + 1 - at
        return longest


def scan(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """doc_id, n_words, matches (label, start and length in words, in order of start) and score of every whole text.

    A-Z is lowered first.  The score is the share of a text's words that lie in some match: 0 without any, 1 for a text
    that is nothing but licence wording.  Null and empty texts have no words; other columns are ignored.
    """
    templates = templates or PHRASES | NOTICES | LICENCES

    def search(batches):
        by_word: dict[bytes, list[tuple[str, Automaton]]] = {}
        for label, template in sorted(templates.items()):
            automaton = Automaton(template)
            for word in automaton.first_words():
                by_word.setdefault(word, []).append((label, automaton))
        for batch in slices(batches, "text"):
            size, found, score = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = WORD.findall((text or b"").lower())
                spans = [(label, at, n) for at in [i for i, w in enumerate(words) if w in by_word]
                         for label, automaton in by_word[words[at]] if (n := automaton.match(words, at))]
                covered, end = 0, 0
                for _, at, n in spans:
                    covered += max(0, at + n - max(at, end))
                    end = max(end, at + n)
                size.append(len(words))
                found.append([{"label": a, "start": b, "length": c} for a, b, c in spans])
                score.append(covered / len(words) if words else 0.0)
            kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size, pa.int64()), pa.array(found, kind), pa.array(score, pa.float64())],
                ["doc_id", "n_words", "matches", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, n_words long, matches array<struct<label: string, start: long, length: long>>, score double")
