"""Find licence texts inside documents with a generalised suffix automaton.

The automaton holds every word sequence that occurs in any licence template. A
document's words are streamed through it once; after each word it knows the longest
sequence ending there that some template contains (the matching statistics). Long
matches of a template are chained over short gaps into spans, and a template counts
as found when its spans cover enough of its words. Short phrases that name a licence
are templates too, found wherever all their words match.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from hookline.llm.common import ascii_lower, map_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Characteristic passages of common licences and notices.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
MIN_MATCH = 3
MAX_GAP = 3
MIN_COVER = 0.7
SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
    "labels array<string>, score double, spans array<struct<label: string, first: long, last: long, cover: double>>"
)


class SuffixAutomaton:
    """All factors of a set of word sequences, with the sequences that contain each."""

    def __init__(self, sequences: list[list[str]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owners = [-1], [0], [0]
        self.words: dict[str, int] = {}
        self.ends: list[int] = []
        for k, sequence in enumerate(sequences):
            state = 0
            for word in sequence:
                state = self._extend(state, self.words.setdefault(word, len(self.words) + 1))
                self.owners[state] |= 1 << k
            self.ends.append(state)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.owners[self.link[state]] |= self.owners[state]
        self.ends = [self._state(s) for s in sequences]

    def _state(self, sequence: list[str]) -> int:
        state = 0
        for word in sequence:
            state = self.next[state][self.words[word]]
        return state

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.owners.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the longest factor of ``state`` followed by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[int]):
        """After each word: (state, length) of the longest factor that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class LicenseScanner:
    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.sizes = [len(t.split()) for t in (*phrases, *(text for _, text in templates))]
        self.phrases = len(phrases)
        self.automaton = SuffixAutomaton([t.split() for t in (*phrases, *(text for _, text in templates))])
        number = self.automaton.words
        self.templates = {
            k: _as_text(np.array([number[w] for w in text.split()])) for k, (_, text) in enumerate(templates, self.phrases)
        }
        at = defaultdict(list)
        for k in range(self.phrases):
            at[self.automaton.ends[k]].append(k)
        # Phrases that end wherever a state is reached, by its chain of suffixes.
        self.named: list[list[int]] = [[] for _ in self.automaton.next]
        for state in sorted(range(1, len(self.named)), key=self.automaton.length.__getitem__):
            self.named[state] = at[state] + self.named[self.automaton.link[state]]
        self.shortest = min([MIN_MATCH, *self.sizes[: self.phrases]])

    def scan(self, text: str | None):
        words = WORD.findall(ascii_lower(text or ""))
        get = self.automaton.words.get
        known = np.fromiter((get(w, 0) for w in words), "int32", len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known > 0, [False]]).astype("int8")))
        named: list[tuple[int, int]] = []
        pieces: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a < self.shortest:  # too short for any phrase or match
                continue
            steps = [*self.automaton.matches(known[a:b].tolist()), (0, 0)]
            for i, (state, length) in enumerate(steps[:-1]):
                named += [(a + i + 1 - self.sizes[k], k) for k in self.named[state] if length >= self.sizes[k]]
                if length >= MIN_MATCH and steps[i + 1][1] <= length:  # it goes no further
                    owners = self.automaton.owners[state] >> self.phrases
                    while owners:
                        k = (owners & -owners).bit_length() - 1
                        owners &= owners - 1
                        pieces[k + self.phrases].append((a + i + 1 - length, a + i))
        return len(words), named, self._spans(pieces, known)

    def _spans(self, pieces: dict[int, list[tuple[int, int]]], known: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Chains of a template's matches that cover enough of it, as (label, first, last, cover).

        Matches follow each other in the template as they do in the document, so a
        repeated fragment covers its place in the template once.
        """
        spans = []
        for k, found in pieces.items():
            template = self.templates[k]
            near: list[list[int]] = []  # first and last word, place reached in the template, words covered
            chains = []
            for first, last in sorted(found):
                near = [c for c in near if first - c[1] <= MAX_GAP + 1]
                for chain in sorted(near, key=lambda c: -c[3]):
                    rest = _as_text(known[max(first, chain[1] + 1) : last + 1])
                    place = template.find(rest, chain[2])
                    if place >= 0:
                        chain[1:] = last, place + len(rest), chain[3] + len(rest)
                        break
                else:
                    match = _as_text(known[first : last + 1])
                    near.append([first, last, template.find(match) + len(match), len(match)])
                    chains.append(near[-1])
            for first, last, _, covered in chains:
                cover = covered / self.sizes[k]
                if cover >= MIN_COVER:
                    spans.append((self.labels[k], first, last, cover))
        return sorted(spans, key=lambda s: s[1:3] + s[:1])


def _as_text(words: np.ndarray) -> str:
    """Word numbers as characters, so that runs of words are found by text search."""
    return "".join(map(chr, words.tolist()))


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Licences named or quoted in each document, one row per row of ``docs``.

    ``n_base`` counts all places where a phrase stands; ``first_word`` and
    ``last_word`` are the smallest and largest word positions where one starts, null
    without any. ``labels`` adds those of template spans. ``score`` is the best cover
    of a template, 1 where a phrase stands. A null text is empty and has no licence.
    """
    made: list[LicenseScanner] = []

    def scan(rows: dict[str, list]) -> dict[str, list]:
        if not made:
            made.append(LicenseScanner(phrases, templates))
        out: dict[str, list] = {k: [] for k in (
            "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")}
        for doc, text in zip(rows["doc_id"], rows["text"]):
            n_words, named, spans = made[0].scan(text)
            base = sorted({made[0].labels[k] for _, k in named})
            starts = [a for a, _ in named]
            score = 1.0 if named else max((s[3] for s in spans), default=0.0)
            row = (doc, n_words, len(named), min(starts, default=None), max(starts, default=None), base,
                   sorted({*base, *(s[0] for s in spans)}), score,
                   [dict(zip(("label", "first", "last", "cover"), s)) for s in spans])
            for name, value in zip(out, row):
                out[name].append(value)
        return out

    return map_rows(docs.select("doc_id", "text"), scan, SCHEMA)
