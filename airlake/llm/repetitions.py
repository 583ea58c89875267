"""Stretches of a text that repeat themselves.

Stuck generators, broken templates and pasted lists fill texts with the same
few words over and over.  Each such stretch is found with its period, however
long, in time that hardly depends on how often it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.tables import slices

# Every difference modulo 31 is one between two of these.
MODULUS, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
RUNS = "array<struct<start: long, length: long, period: long>>"


class CommonExtensions:
    """How far a sequence reads the same from two places on.

    Only suffixes that start at the cover's places are sorted.  From any two
    places some equal number of steps, fewer than ``MODULUS``, leads to such
    suffixes; those steps are compared one by one.  What two sorted suffixes
    have in common is the least that neighbours between them have.
    """

    def __init__(self, sequence: np.ndarray):
        """``sequence`` holds 32-bit numbers, none of them -1."""
        self._items = np.append(sequence, np.full(3 * MODULUS, -1)).astype(np.int32)
        rows = len(sequence) // MODULUS + 2
        self._rows = rows
        self._class = np.full(MODULUS, -1)
        self._class[COVER] = np.arange(len(COVER))
        self._first = np.zeros(MODULUS, dtype=np.int64)  # by difference, the cover's place to go to
        for one in COVER:
            self._first[(COVER - one) % MODULUS] = one
        # Samples are kept class by class, so that the next in a class is MODULUS items on.
        places = (COVER[:, None] + np.arange(rows) * MODULUS).ravel()
        places = np.minimum(places, len(self._items) - MODULUS)
        blocks = np.lib.stride_tricks.sliding_window_view(self._items, MODULUS)[places]
        names = np.unique(blocks.view(np.dtype((np.void, blocks.itemsize * MODULUS))).ravel(), return_inverse=True)[1]
        levels, step = [names], 1
        while names.max() + 1 < len(names) and step < rows:
            names = np.unique(names * (len(names) + 1) + self._ahead(names, step), return_inverse=True)[1]
            levels.append(names)
            step *= 2
        order = np.argsort(names, kind="stable")
        self._rank = np.empty(len(order), dtype=np.int64)
        self._rank[order] = np.arange(len(order))
        self._least = [self._neighbours(places, levels, order)]
        width = 1
        while 2 * width <= len(order) - 1:
            last = self._least[-1]
            self._least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _ahead(self, names: np.ndarray, step: int) -> np.ndarray:
        """The names ``step`` samples further on in each class, from 1; 0 beyond its end."""
        ahead = np.zeros((len(COVER), self._rows), dtype=np.int64)
        ahead[:, : self._rows - step] = names.reshape(ahead.shape)[:, step:] + 1
        return ahead.ravel()

    def _neighbours(self, places: np.ndarray, levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """The length that each sorted suffix has in common with the next."""
        one, other = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(one), dtype=np.int64)
        room = lambda sample: self._rows - 1 - sample % self._rows
        for k in range(len(levels) - 1, -1, -1):
            same = (levels[k][one] == levels[k][other]) & (np.minimum(room(one), room(other)) >= 1 << k)
            one[same] += 1 << k
            other[same] += 1 << k
            common[same] += MODULUS << k
        return common + self._compare(places[one], places[other], np.full(len(one), MODULUS))

    def _compare(self, one: np.ndarray, other: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Equal items from two places on, up to ``steps``."""
        equal, going = np.zeros(len(one), dtype=np.int64), np.arange(len(one))
        for k in range(MODULUS):
            going = going[(steps[going] > k) & (self._items[one[going] + k] == self._items[other[going] + k])]
            if not len(going):
                break
            equal[going] += 1
        return equal

    def lengths(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The common length from ``one`` and from ``other`` on, pair by pair.
        The two places of a pair must differ."""
        steps = (self._first[(other - one) % MODULUS] - one) % MODULUS
        found = self._compare(one, other, steps)
        on = np.flatnonzero(found == steps)
        sample = lambda place: self._rank[self._class[place % MODULUS] * self._rows + place // MODULUS]
        ranks = np.sort([sample(place[on] + steps[on]) for place in (one, other)], axis=0)
        level = np.frexp(ranks[1] - ranks[0])[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            low, high = ranks[0][at], ranks[1][at] - (1 << int(k))
            found[on[at]] += np.minimum(self._least[k][low], self._least[k][high])
        return found


def _suspects(items: np.ndarray, ends: np.ndarray, sizes: np.ndarray, times: int, at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a repetition may be, about ``at_once`` at a time.

    The texts stand in ``items`` from the longest to the shortest.  With
    period p, a stretch of ``times`` periods has an equal item p further on at
    ``times`` - 1 neighbouring multiples of p, so only multiples are looked
    at: n + n/2 + n/3 ... places in all.
    """
    places, periods, waiting = [], [], 0
    reach = np.searchsorted(-sizes, -times * np.arange(1, sizes[0] // times + 1), side="right")
    for period, texts in enumerate(reach.tolist(), 1):
        part = items[: ends[texts - 1]]
        equal = part[:-period:period] == part[period::period]
        if np.count_nonzero(equal) < times - 1:
            continue
        room = len(equal) - times + 2
        hits = equal[:room].copy()
        for k in range(1, times - 1):
            hits &= equal[k : room + k]
        at = np.flatnonzero(hits) * period
        places.append(at)
        periods.append(np.full(len(at), period))
        waiting += len(at)
        if waiting >= at_once:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, waiting = [], [], 0
    if waiting:
        yield np.concatenate(places), np.concatenate(periods)


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period: that period's multiples
    give the same stretch."""
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[first]


def _in_a_row(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts one after the other, each with an end of its own; the ends'
    places plus one; and the sizes."""
    sizes = np.array([len(t) for t in texts])
    items = np.concatenate([part for k, t in enumerate(texts) for part in (t, [-2 - k])]).astype(np.int32)
    return items, np.cumsum(sizes + 1), sizes


def repetitions(texts: list[np.ndarray], times: int = 4, least: int = 6) -> list[np.ndarray]:
    """For each sequence of numbers from 0 on, its repetitions: rows of start,
    length and period, by start and then period.

    A repetition is as long as it can be with its smallest period, at least
    ``times`` periods (three or more) and ``least`` items.
    """
    found = [np.zeros((0, 3), dtype=np.int64)] * len(texts)
    chosen = sorted((i for i, t in enumerate(texts) if len(t) >= times), key=lambda i: -len(texts[i]))
    if chosen:  # most texts have no suspects and need no measuring
        items, ends, sizes = _in_a_row([texts[i] for i in chosen])
        suspected = [np.unique(np.searchsorted(ends, places, side="right")) for places, _ in _suspects(items, ends, sizes, times)]
        chosen = [chosen[k] for k in np.unique(np.concatenate(suspected))] if suspected else []
    if not chosen:
        return found
    items, ends, sizes = _in_a_row([texts[i] for i in chosen])
    forwards, backwards, last = CommonExtensions(items), CommonExtensions(items[::-1]), len(items) - 1
    rows = found[0]
    for places, periods in _suspects(items, ends, sizes, times):
        if len(rows):  # within a known stretch, multiples of its period have nothing new
            start, length, period = rows[np.maximum(0, np.searchsorted(rows[:, 0], places, side="right") - 1)].T
            new = (places < start) | (places + periods >= start + length) | (periods % period > 0)
            places, periods = places[new], periods[new]
        back = backwards.lengths(last - places + 1, last - places - periods + 1)
        lengths = back + forwards.lengths(places, places + periods) + periods
        long = lengths >= np.maximum(least, times * periods)
        rows = _distinct(np.concatenate([rows, np.stack([places - back, lengths, periods], axis=1)[long]]))
    text = np.searchsorted(ends, rows[:, 0], side="right")
    rows[:, 0] -= (ends - sizes - 1)[text]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0], text))]
    cuts = np.searchsorted(np.sort(text), np.arange(len(chosen) + 1))
    for k, i in enumerate(chosen):
        found[i] = rows[cuts[k] : cuts[k + 1]]
    return found


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with one period left of each repetition."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _search(times: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            texts = [(text or b"").split() for text in batch.column("text").to_pylist()]
            number: dict[bytes, int] = {}
            runs = repetitions([np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int32) for words in texts], times, least)
            rows = np.concatenate(runs)
            fields = [pa.array(rows[:, k]) for k in range(3)]
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            found = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            collapsed = pa.array(map(_without_repeats, texts, runs), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, collapsed], ["doc_id", "runs", "collapsed"])

    return run


def find_repetitions(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """The repetitions of every text (``doc_id``, ``text``).

    Returns ``doc_id``, ``runs`` (start and length in words, and period, by
    start and then period) and ``collapsed``, the words joined by one space
    with a single period left of each repetition.  Words are what stands
    between ASCII white space.

    A null text counts as empty: no runs and an empty ``collapsed``.  Each row
    is judged by itself, so repeated ids and rows, and rows without an id,
    come back as often as they are given.
    """
    rows = docs.select("doc_id", docs["text"].cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(_search(times, least), f"doc_id {id_type}, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", found["collapsed"].cast("string"))


def summary(found: DataFrame) -> DataFrame:
    """One line of figures for each row of :func:`find_repetitions`.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (length by
    period, in thousandths) describe the repetition with the most periods, of
    equal ones the first and then that with the smallest period; they are null
    without one.  ``runs_sha256`` is of all runs written out a line each,
    ``collapsed_sha256`` of the collapsed text.
    """
    strength = lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("first"), (-r.period).alias("short"), r.alias("run"))
    top = F.array_max(F.transform("runs", strength)).run
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    rows = found.withColumn("top", top)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
