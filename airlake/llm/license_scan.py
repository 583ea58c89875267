"""Finding licence texts and notices in documents.

Whole licences, notices and phrases that name a licence form one suffix
automaton, through which a document's words stream.  It gives the longest runs
of words that the document shares with them.  Long runs are chained, in the
order of both texts, into the span of the template that the document covers;
so texts with changed names, left out sentences or other punctuation are still
found, and the time grows with the length of the text only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.tables import read_table, slices

#: Phrases that name a licence, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Whole licences, and standard notices and openings with labels of their own.
TEMPLATES = {
    **{f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files("airlake.llm").joinpath("licenses").iterdir(), key=lambda f: f.name)},
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    "cc-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and characters beyond
    ASCII, with ASCII letters in lower case."""
    return _WORD.findall(text.lower())


class TemplateAutomaton:
    """A suffix automaton over several word sequences.

    State 0 stands for the empty run.  ``step`` holds each state's successors
    by word, ``link`` the state of its longest shorter context and ``length``
    its longest run.  Words of the sequences are numbered through, with
    ``margin`` unused numbers before each.
    """

    def __init__(self, templates: list[list[bytes]], margin: int = 1):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.first: list[int] = []  # number of each template's first word
        read: list[tuple[int, int]] = []  # state after each word, and the number behind the word
        self.total = 0
        for words in templates:
            self.total += margin
            self.first.append(self.total)
            last = 0
            for word in words:
                last = self._extend(last, word)
                self.total += 1
                read.append((last, self.total))
        self._list_places(read)

    def _list_places(self, read: list[tuple[int, int]]) -> None:
        """Order the places where runs end so that each state's are a slice:
        a state's runs also end where those of longer contexts do."""
        own: list[list[int]] = [[] for _ in self.step]
        for state, end in read:
            own[state].append(end)
        longer: list[list[int]] = [[] for _ in self.step]
        for state, link in enumerate(self.link[1:], 1):
            longer[link].append(state)
        places: list[int] = []
        self.low, self.high = [0] * len(self.step), [0] * len(self.step)
        stack = [0]
        while stack:
            state = stack.pop()
            if state < 0:
                self.high[~state] = len(places)
                continue
            self.low[state] = len(places)
            places += own[state]
            stack.append(~state)
            stack += longer[state]
        self.places = np.array(places, dtype=np.int64)

    def ends(self, state: int) -> np.ndarray:
        """Numbers behind the last words of a state's runs, in all templates."""
        return self.places[self.low[state] : self.high[state]]

    def _add(self, step: dict[bytes, int], length: int, link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes, to: int) -> int:
        """The state for exactly the runs of ``state`` followed by ``word``;
        made by dividing ``to`` if that also holds longer ones."""
        length = self.length[state] + 1
        if self.length[to] == length:
            return to
        part = self._add(dict(self.step[to]), length, self.link[to])
        self.link[to] = part
        while state >= 0 and self.step[state].get(word) == to:
            self.step[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:  # an earlier template has this run
            return self._split(last, word, self.step[last][word])
        new = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.step[last][word])
        return new

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: (end, length, state) of the longest run ending
        with each word that stands in a template, where there is one."""
        step, link, length = self.step, self.link, self.length
        state = size = 0
        for end, word in enumerate(words, 1):
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = step[state].get(word)
            if to is not None:
                state, size = to, size + 1
                yield end, size, state


class LicenseScanner:
    """Phrases and template spans in a text's words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], min_run: int, min_cover: float, min_part: int, max_gap: int = 32):
        self.labels = [*phrases.values(), *templates]
        texts = [words_of(t.encode()) for t in [*phrases, *templates.values()]]
        self.automaton = automaton = TemplateAutomaton(texts, max_gap + 1)
        self.sizes = np.array([len(t) for t in texts])
        self.min_run, self.max_gap = min_run, max_gap
        self.template = np.repeat(np.arange(len(texts)), self.sizes + max_gap + 1)  # by number of the word before
        self.enough = np.minimum(min_part, min_cover * self.sizes)
        self.enough[: len(phrases)] = np.inf  # phrases have places, not spans
        self.phrase_at: dict[int, list[int]] = {}
        for p, words in enumerate(texts[: len(phrases)]):
            state = 0
            for word in words:
                state = automaton.step[state][word]
            self.phrase_at.setdefault(state, []).append(p)
        for state in sorted(range(1, len(automaton.step)), key=automaton.length.__getitem__):
            shorter = self.phrase_at.get(automaton.link[state])
            if shorter:  # a run ends with every shorter context's runs, too
                self.phrase_at[state] = self.phrase_at.get(state, []) + shorter

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, float]]]:
        """Places (phrase, first word), and spans (template, first word, end,
        covered share)."""
        places, long = [], []
        before = (0, 0, 0)
        for run in self.automaton.runs(words):
            end, size, state = run
            if before[1] >= self.min_run and (size <= before[1] or end > before[0] + 1):  # the run before went no further
                long.append(before)
            before = run
            for p in self.phrase_at.get(state, ()):
                if size >= self.sizes[p]:
                    places.append((p, end - int(self.sizes[p])))
        if before[1] >= self.min_run:
            long.append(before)
        if sum(size for _, size, _ in long) < self.enough.min(initial=np.inf):
            return places, []
        taken = np.zeros(len(words), dtype=bool)
        spans = []  # where templates share a text, the one that covers most of it counts
        for t, first, end, covered in sorted(self._chains(long), key=lambda s: (-s[3], self.sizes[s[0]], s)):
            if 2 * np.count_nonzero(taken[first:end]) <= end - first:
                taken[first:end] = True
                spans.append((t, first, end, float(covered / self.sizes[t])))
        return places, sorted(spans, key=lambda s: s[1:3])

    def _chains(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
        """Spans of templates (with the number of words covered) that chain
        runs.  From one run to the next, text and template go on by at most
        ``max_gap`` words; words in both runs count once.

        For each place in a template, the best chain that ends there is kept,
        until a better one comes or the text has left it behind.
        """
        gap, size = self.max_gap, self.automaton.total + 1
        until, covered, start = np.full(size, -size - gap), np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for end, n, state in runs:
            ends = self.automaton.ends(state)
            shift = np.arange(-gap, min(n, gap))
            last = (ends - n)[:, None] + shift  # where a chain before this run may end
            again = np.maximum(np.maximum(until[last] - (end - n), shift), 0)
            total = np.where((until[last] >= end - n - gap) & (again < n), covered[last] + n - again, 0)
            choice = total.argmax(axis=1)
            rows = np.arange(len(ends))
            total, last = total[rows, choice], last[rows, choice]
            first = np.where(total > n, start[last], end - n)
            total = np.maximum(total, n)
            new = (total >= covered[ends]) | (until[ends] < end - gap)
            ends, total, first = ends[new], total[new], first[new]
            until[ends], covered[ends], start[ends] = end, total, first
            template = self.template[ends - 1]
            for i in np.flatnonzero(total >= self.enough[template]).tolist():
                key = int(template[i]), int(first[i])
                best[key] = max(best.get(key, (0, 0)), (int(total[i]), -end))
        return [(t, first, -end, n) for (t, first), (n, end) in best.items()]


@lru_cache(maxsize=1)
def _scanner(phrases: tuple, templates: tuple, *limits: float) -> LicenseScanner:
    """One scanner for all tasks of a Python worker."""
    return LicenseScanner(dict(phrases), dict(templates), *limits)


FOUND = (
    "doc_id long, n_words long, phrases array<struct<label: string, first_word: long>>, "
    "spans array<struct<label: string, first_word: long, end_word: long, covered: double>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    min_run: int = 4,
    min_cover: float = 0.6,
    min_part: int = 40,
    max_gap: int = 32,
) -> DataFrame:
    """Licence phrases and template spans in every document (``doc_id``,
    ``text``).

    Returns ``doc_id``, ``n_words``, ``phrases`` (every place, words counted
    from 0) and ``spans`` (parts of the text that cover at least ``min_cover``
    of a template by runs of ``min_run`` words or more, or ``min_part`` words
    of it).  A span ends where text or template go on for more than ``max_gap``
    words without such a run.  Where templates share a passage, the one that
    covers more of the text is named.  A null text counts as empty and has
    neither.  Repeated rows are scanned each for itself.

    One pass over the texts without a shuffle; memory for the templates
    depends on them alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(tuple(phrases.items()), tuple(templates.items()), min_run, min_cover, min_part, max_gap)
        kinds = pa.schema(
            [
                ("doc_id", pa.int64()),
                ("n_words", pa.int64()),
                ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))),
                (
                    "spans",
                    pa.list_(
                        pa.struct(
                            [("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())]
                        )
                    ),
                ),
            ]
        )
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = words_of(text or b"")
                places, spans = scanner.scan(words)
                rows.append(
                    {
                        "doc_id": doc_id,
                        "n_words": len(words),
                        "phrases": [{"label": scanner.labels[p], "first_word": at} for p, at in places],
                        "spans": [
                            {"label": scanner.labels[t], "first_word": a, "end_word": b, "covered": c} for t, a, b, c in spans
                        ],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, FOUND)


def query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and labels of every document.  The score is 1 where a
    phrase names a licence, else the best covered share of a template."""
    found = scan_licenses(read_table(spark, source_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    covered = F.coalesce(F.array_max("spans.covered"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(covered).alias("score"),
    )
