"""Repetitions, hard negatives and the similarity join against plain Python,
on small made-up rows with nulls, empty texts, ties, repeats and extra columns."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from airlake.llm import hard_negatives, repetitions
from airlake.llm.repetitions import CommonExtensions

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs_of(words, times=4, least=6):
    runs = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end - i + p >= max(least, times * p) and end > i:
                runs.setdefault((i, end - i + p), p)
            i = max(end, i + 1)
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def repeating_texts():
    draw = random.Random(3)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "x a b a b a b a b y", "la  la\tla la la la dum", "é é é é é é"]
    for _ in range(150):
        words = [draw.choice("abcdefgh"[: draw.choice([2, 3, 8])]) for _ in range(draw.randrange(100))]
        if words and draw.random() < 0.7:
            at, period = draw.randrange(len(words)), draw.randrange(1, 14)
            words[at:] = [words[min(at + i % period, len(words) - 1)] for i in range(len(words) - at)]
        texts.append(" ".join(words))
    return texts


def test_repetitions_equal_brute_force(spark):
    texts = repeating_texts()
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(5, texts[5], "clash", 7), (None, texts[6], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    found = repetitions.find_repetitions(docs).collect()
    assert len(found) == len(rows)
    known = {**dict(enumerate(texts)), None: texts[6]}
    for row in found:
        words = words_of(known[row.doc_id])
        runs = runs_of(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repetitions.find_repetitions(docs.limit(0)).count() == 0


def test_repetitions_of_a_long_monotonous_text():
    text = np.append(np.zeros(200_000, dtype=np.int32), np.arange(1, 6))
    assert repetitions.repetitions([text])[0].tolist() == [[0, 200_000, 1]]


def test_common_extensions_equal_direct_comparison():
    draw = np.random.default_rng(4)
    text = draw.integers(0, 2, 400).astype(np.int32)
    text[100:300] = np.resize(text[:9], 200)
    one, other = draw.integers(0, 400, (2, 4000))
    one, other = one[one != other], other[one != other]

    def common(i, j):
        n = 0
        while max(i, j) + n < len(text) and text[i + n] == text[j + n]:
            n += 1
        return n

    assert CommonExtensions(text).lengths(one, other).tolist() == [common(i, j) for i, j in zip(one.tolist(), other.tolist())]


def test_summary_names_the_strongest_repetition(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c"), (2, None)], "doc_id long, text string")
    one, other = repetitions.summary(repetitions.find_repetitions(docs)).orderBy("doc_id").collect()
    assert tuple(one)[1:6] == (2, 8, 7, 1, 7000)
    assert tuple(other)[1:6] == (0, None, None, None, None) and other.collapsed_sha256 == other.runs_sha256


def mined(rows, anchors, k=5, percent=80):
    units = {i: np.floor(256 * np.array(v, dtype=float)).astype(int).tolist() for i, _, v in rows}
    score = lambda i, j: sum(a * b for a, b in zip(units[i], units[j]))
    label, out = {i: own for i, own, _ in rows}, []
    for anchor in anchors:
        near = sorted((i for i in label if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in near if label[i] == label[anchor]][:k]:
            high = score(anchor, positive)
            fits = [i for i in near if label[i] != label[anchor] and percent * high <= 100 * score(anchor, i) <= 100 * high]
            out += [(anchor, positive, n, i, high, score(anchor, i)) for n, i in enumerate(fits[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 1e7])
def test_hard_negatives_equal_brute_force(spark, size):
    draw = random.Random(9)
    rows = [(i, draw.randrange(3), [size * draw.choice([0.1, 0.25, 0.3, -0.2]) for _ in range(6)]) for i in range(160)]
    rows += [(200 + i, i % 3, rows[0][2]) for i in range(30)]  # equal vectors tie
    odd = [(300, None, [0.1] * 6), (301, 1, None), (302, 1, [float("nan")] * 6), (303, 1, [None] + [0.1] * 5), (None, 1, [0.1] * 6)]
    odd += [(304, 2, [float("inf")] * 6), rows[0], rows[0]]
    schema = "vec_id long, label int, embedding array<double>"
    vectors = spark.createDataFrame([(*r, "clash", 0) for r in rows + odd], schema + ", bounds string, score int").repartition(4)
    found = hard_negatives.hard_negatives(vectors, vectors["vec_id"] % 20 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows, [i for i, _, _ in rows if i % 20 == 0])
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors["vec_id"] % 20 == 0).count() == 0


def shingle_set(text):
    words = words_of((text or "").translate(ASCII_LOWER))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def similar_texts():
    """Copies with a few words changed, copies of copies, and texts made of
    passages that many others hold."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(120)]
    passages = [[word() for _ in range(25)] for _ in range(8)]
    texts = [None, "", "\n ", "One two", "one  TWO", "one two three", " ".join(base), " ".join(base).upper()]
    for _ in range(60):
        words = base[:]
        for _ in range(draw.choice([1, 2, 3, 4, 6])):
            words[draw.randrange(120)] = word()
        texts.append(" ".join(words))
        base = words if draw.random() < 0.2 else base
    for _ in range(50):
        texts.append(" ".join(w for p in draw.sample(passages, 3) for w in p))
    return texts + [" ".join(word() for _ in range(80)) for _ in range(40)]
