"""Licence scan by template-markup matching.

A template is licence wording with the public SPDX template markup:
``<<beginOptional>> ... <<endOptional>>`` encloses words that a text may
leave out, and ``<<var;name="...";original="...";match="...">>`` stands for
words that a text may replace. :func:`compile_template` turns one into a
token automaton, and :class:`Scanner` runs all automata over a text at once.
A place is reported only if every mandatory word stands there exactly.

Texts are compared as words: A-Z in lower case, digits, and everything
outside ASCII; all else separates words.

Defined results: null and empty texts have no words and no matches; texts
are read in blocks, so their length doesn't matter; overlapping places all
count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r'<<beginOptional>>|<<endOptional>>|<<var;name="[^"]*";original="[^"]*";match="([^"]*)">>')
BLOCK_CHARS = 1_000_000
LOWER = {c: c + 32 for c in range(65, 91)}

#: Names of licences, as they stand in running text.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

_VERSION = '<<var;name="version";original="";match="[0-9]+( [0-9]+)?">>'

#: Licence notices and short licence texts; a version is matched as words, so 2.0 is "2 0".
NOTICES = {
    "gpl-2": "gnu general public license <<beginOptional>>as published by the free software foundation either<<endOptional>> version 2",
    "gpl-3": "gnu general public license <<beginOptional>>as published by the free software foundation either<<endOptional>> version 3",
    "apache-2.0": "apache license <<beginOptional>>version<<endOptional>> 2.0",
    "cc-by-versioned": f"cc by <<beginOptional>>international<<endOptional>> {_VERSION}",
    "cc-by-nc": f"cc by nc <<beginOptional>>sa<<endOptional>> <<beginOptional>>nd<<endOptional>> {_VERSION}",
    "cc-by-sa": f"cc by sa {_VERSION}",
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files <<beginOptional>>(the \"Software\")<<endOptional>>, to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next "
        "paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software."
    ),
    "isc-text": (
        "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above "
        "copyright notice, this list of conditions and the following disclaimer."
    ),
}


def words(text: str) -> list[str]:
    return WORD.findall(text.translate(LOWER))


class Automaton:
    """States with word edges, free edges and regions of any words; state 0 begins, ``end`` accepts."""

    def __init__(self):
        self.word: list[tuple[str, int] | None] = [None]
        self.free: list[list[int]] = [[]]
        self.region: dict[int, tuple[re.Pattern, int]] = {}
        self.end = 0
        self.mandatory = 0

    def state(self) -> int:
        self.word.append(None)
        self.free.append([])
        return len(self.word) - 1

    def closure(self, state: int) -> set[int]:
        seen, todo = {state}, [state]
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return seen


def compile_template(template: str) -> Automaton:
    """Token automaton of one template; unbalanced markup raises ``ValueError``."""
    auto, at, opened, begin = Automaton(), 0, [], 0
    pieces = [(m.start(), m.end(), m) for m in MARKUP.finditer(template)] + [(len(template), len(template), None)]
    for start, stop, mark in pieces:
        for w in words(template[begin:start]):
            nxt = auto.state()
            auto.word[at] = (w, nxt)
            at = nxt
            auto.mandatory += not opened
        begin = stop
        if mark is None:
            continue
        if mark.group() == "<<beginOptional>>":
            inner = auto.state()
            auto.free[at].append(inner)
            opened.append(at)
            at = inner
        elif mark.group() == "<<endOptional>>":
            if not opened:
                raise ValueError("<<endOptional>> without <<beginOptional>>")
            after = auto.state()
            auto.free[at].append(after)
            auto.free[opened.pop()].append(after)
            at = after
        else:
            inner, after = auto.state(), auto.state()
            auto.free[at].append(inner)
            auto.region[inner] = (re.compile(mark.group(1)), after)
            at = after
    if opened:
        raise ValueError("<<beginOptional>> without <<endOptional>>")
    auto.end = at
    if not auto.mandatory:
        raise ValueError("a template needs a mandatory word")
    return auto


class Scanner:
    """All templates over one text. A replaceable region takes at most ``region_words`` words."""

    def __init__(self, templates: dict[str, str], region_words: int = 40):
        self.autos = {name: compile_template(t) for name, t in templates.items()}
        self.region_words = region_words
        self.first: dict[str, list[str]] = {}
        for name, auto in self.autos.items():
            begin = auto.closure(0)
            if auto.end in begin or any(s in auto.region for s in begin):
                raise ValueError(f"template {name} has to begin with a mandatory word")
            for w in {auto.word[s][0] for s in begin if auto.word[s]}:
                self.first.setdefault(w, []).append(name)

    def scan(self, text: str) -> tuple[int, list[tuple[str, int, int]]]:
        """Number of words, and (template, first word, word after the last) of every place; the longest per start."""
        seen, found, live = 0, {}, []
        for block in self._blocks(text):
            begins = [i for i, w in enumerate(block) if w in self.first]
            nxt = 0
            i = 0
            while True:
                if not live:
                    if nxt == len(begins):
                        break
                    i = begins[nxt]
                if i >= len(block):
                    break
                w = block[i]
                if nxt < len(begins) and begins[nxt] == i:
                    live += [(name, seen + i, s, ()) for name in self.first[w] for s in self.autos[name].closure(0)]
                    nxt += 1
                live = self._step(live, w, seen + i + 1, found)
                i += 1
            seen += len(block)
        return seen, sorted((name, start, end) for (name, start), end in found.items())

    def _step(self, live, w, after, found):
        moved = {}
        for name, start, state, taken in live:
            auto, targets = self.autos[name], []
            edge = auto.word[state]
            if edge and edge[0] == w:
                targets = [(s, ()) for s in auto.closure(edge[1])]
            elif state in auto.region and len(taken) < self.region_words:
                pattern, out = auto.region[state]
                taken = (*taken, w)
                targets = [(state, taken)]
                if pattern.fullmatch(" ".join(taken)):
                    targets += [(s, ()) for s in auto.closure(out)]
            for s, t in targets:
                if s == auto.end:
                    found[name, start] = after
                moved[name, start, s, t] = None
        return list(moved)

    @staticmethod
    def _blocks(text: str) -> Iterator[list[str]]:
        """Words in blocks; a block ends where a word does."""
        begin = 0
        while begin < len(text):
            end = min(len(text), begin + BLOCK_CHARS)
            while end < len(text) and WORD.match(text[end].translate(LOWER)):
                end += 1
            yield words(text[begin:end])
            begin = end


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document with what its licence wording says.

    ``doc_id``, ``n_words``, ``n_base`` (places of ``phrases``), ``first_word``
    and ``last_word`` (their smallest and largest start, or null),
    ``base_labels``, ``labels`` (with those of ``notices``), ``score`` and
    ``places`` (label, first word, number of words). The score grows with the
    mandatory words of the longest template found: 1 - 1/(1 + words), 0 without one.
    """
    clash = phrases.keys() & notices.keys()
    if clash:
        raise ValueError(f"labels used twice: {sorted(clash)}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double, places array<struct<label: string, first_word: bigint, n_words: bigint>>"
    )

    def run(batches):
        scanner = Scanner({**phrases, **notices})
        place = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), place]
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "places"]
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n, found = scanner.scan(text.as_py() or "")
                starts = [s for name, s, _ in found if name in phrases]
                base = sorted({name for name, _, _ in found if name in phrases})
                most = max((scanner.autos[name].mandatory for name, _, _ in found), default=0)
                places = [{"label": name, "first_word": s, "n_words": e - s} for name, s, e in found]
                span = (min(starts), max(starts)) if starts else (None, None)
                rows.append((n, len(starts), *span, ",".join(base), ",".join(sorted({f[0] for f in found})), 1 - 1 / (1 + most), places))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(run, schema)
