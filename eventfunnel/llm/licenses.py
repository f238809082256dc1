"""Licence notices in texts, whole or changed, found by matching statistics against known notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame

from eventfunnel.llm.common import map_texts, texts

# Words are runs of digits, letters and everything beyond ASCII; letters A-Z count as lower case.
SEPARATED = bytes(b if chr(b).isdigit() and b < 128 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
                  for b in range(256))
PIECE = 1 << 20      # bytes of a text split into words at a time
LONG_MATCH = 5       # words that a match of a notice must have to count
MAX_GAP = 30         # changed words that a chain of matches may bridge
COVERAGE = 0.8       # share of a notice's words that its matches must cover

# Phrases that name a licence by themselves, as label and words.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

# Notices of common licences, as label and text.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "This project is licensed under the terms of the MIT license"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", """You may not use this file except in compliance with the License. You may obtain a copy of the
License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the
License."""),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version."""),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mpl-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
any purpose, commercial or non-commercial, and by any means."""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
)


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, piece by piece, so that a long text never stands as words as a whole."""
    text, start = text.translate(SEPARATED), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class Automaton:
    """The suffix automaton of several word sequences.

    A state stands for word runs that end at the same places of the templates.  ``places[s]``
    lists those places as ``(template, end)``, and ``whole[s]`` the phrases that end wherever
    the state's runs do.
    """

    def __init__(self, templates: list[list[bytes]], phrases: int):
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in templates for w in t))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]
        self.sizes = [len(t) for t in templates]
        pairs, ends = set(), []
        for k, template in enumerate(templates):
            state, ids = 0, [self.vocabulary[w] for w in template]
            for i, w in enumerate(ids):
                state = self._extend(state, w)
                self.places[state].add((k, i + 1))
            ends.append(state)
            pairs.update(a * len(self.vocabulary) + b for a, b in zip(ids, ids[1:]))
        self.pairs = np.array(sorted(pairs), np.int64)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for s in reversed(by_length):
            self.places[self.link[s]] |= self.places[s]
        self.whole: list[tuple[int, ...]] = [()] * len(self.next)
        for s in by_length:
            self.whole[s] = self.whole[self.link[s]] + tuple(k for k in range(phrases) if ends[k] == s)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.places.append(set())
        return len(self.next) - 1

    def _split(self, before: int, w: int, state: int) -> int:
        """A state of its own for the runs of ``state`` that are one word longer than those of ``before``."""
        clone = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = clone
        while before >= 0 and self.next[before].get(w) == state:
            self.next[before][w] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, w: int) -> int:
        known = self.next[last].get(w)
        if known is not None:  # an earlier template has the same run
            return known if self.length[known] == self.length[last] + 1 else self._split(last, w, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and w not in self.next[last]:
            self.next[last][w] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][w]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, w, known)
        return new

    def runs(self, pieces: Iterator[list[bytes]]) -> Iterator[tuple[int, list[int]]]:
        """Stretches of a text in which every two neighbouring words are neighbours in a template too.

        Elsewhere no match is longer than one word.  Gives the number of the first word and the
        word ids; a stretch that goes on in the next piece comes in two, the second without its
        first word's number repeated.  The last item is the number of words and no ids.
        """
        other, at, last = len(self.vocabulary), 0, []
        for words in pieces:
            ids = np.array(last + [*map(self.vocabulary.get, words, repeat(other))], np.int64)
            first, at, last = at - len(last), at + len(words), ids[-1:].tolist()
            maybe = np.flatnonzero((ids[:-1] < other) & (ids[1:] < other))
            pair = ids[maybe] * other + ids[maybe + 1]
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            there = maybe[self.pairs[place] == pair] if len(self.pairs) else maybe[:0]
            for run in np.split(there, np.flatnonzero(np.diff(there) > 1) + 1):
                if len(run):
                    yield first + int(run[0]), ids[run[0]:run[-1] + 2].tolist()
        yield at, []

    def matches(self, pieces: Iterator[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """The matching statistics of a text: ``(end, length, state)`` for every word in a run, then for its end."""
        state = length = at = 0
        for start, ids in self.runs(pieces):
            if start == at - 1:
                start, ids = at, ids[1:]  # the run before goes on
            else:
                state = length = 0
            for at, w in enumerate(ids, start + 1):
                while state and w not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state].get(w, 0)
                length = length + 1 if state else 0
                yield at, length, state
        yield start, 0, 0


def _chains(fragments: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, float]]:
    """Join matches ``(end in text, end in notice, length)`` of one notice that follow each other in both.

    Returns ``(start, end, coverage)`` of the chains that cover enough of the notice, without overlaps.
    """
    best: list[tuple[int, int]] = []  # words covered up to each match, and where its chain starts
    first = 0
    for i, (end, place, length) in enumerate(fragments):
        covered, start = length, end - length
        while fragments[first][0] < end - length - MAX_GAP:
            first += 1
        for j in range(first, i):
            e, p, _ = fragments[j]
            if e < end and p < place and place - length - p <= MAX_GAP:
                joined = best[j][0] + min(length, end - e, place - p)
                if joined > covered:
                    covered, start = joined, best[j][1]
        best.append((covered, start))
    out: list[tuple[int, int, float]] = []
    for (covered, start), (end, _, _) in zip(best, fragments):
        if covered >= COVERAGE * size:
            if out and start < out[-1][1]:  # of chains that overlap, the better one
                if covered / size <= out[-1][2] or len(out) > 1 and start < out[-2][1]:
                    continue
                out.pop()
            out.append((start, end, covered / size))
    return out


def scanner(phrases=PHRASES, notices=NOTICES):
    """A function from a UTF-8 text to its number of words, phrases and notices (see :func:`find_licenses`)."""
    named = [*phrases, *notices]
    automaton = Automaton([[w for ws in words_of(t.encode()) for w in ws] for _, t in named], len(phrases))
    labels, sizes, whole = [n for n, _ in named], automaton.sizes, automaton.whole

    def scan(text: bytes) -> tuple[int, list[dict], list[dict]]:
        found, fragments, before = [], {}, (0, 0, 0)
        for match in automaton.matches(words_of(text)):
            end, length, state = match
            for k in whole[state]:
                if length >= sizes[k]:
                    found.append({"label": labels[k], "start": end - sizes[k], "end": end})
            if before[1] >= LONG_MATCH and (length <= before[1] or end != before[0] + 1):
                for k, place in automaton.places[before[2]]:
                    if k >= len(phrases):
                        fragments.setdefault(k, []).append((before[0], place, before[1]))
            before = match
        spans = sorted((s, e, labels[k], c) for k, f in fragments.items() for s, e, c in _chains(sorted(f), sizes[k]))
        return before[0], found, [{"label": n, "start": s, "end": e, "coverage": c} for s, e, n, c in spans]

    return scan


def find_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licences named or quoted in texts: ``doc_id, n_words, phrases, notices``, one row per row.

    ``phrases`` lists every place where the words of a phrase, two or more, stand one after the
    other, as ``label, start, end`` in words from 0.  ``notices`` lists stretches that hold at least four
    fifths of a notice's words in matches of five words or more, in their order and at most 30
    changed words apart, with the share covered as ``coverage``.  Case and punctuation do not
    matter.  Null and empty texts have no words; repeated rows and rows without an id are each
    scanned; other columns are not read.

    A text streams word by word through one automaton of all phrases and notices, so the time
    does not depend on their number, and a task holds one text and its matches.
    """
    span = "label: string, start: bigint, end: bigint"
    return map_texts(texts(docs, id_col, text_col), lambda: scanner(phrases, notices),
                     f"n_words long, phrases array<struct<{span}>>, notices array<struct<{span}, coverage: double>>")
