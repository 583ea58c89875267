"""The text jobs as users call them, over a stored table of made-up documents,
against plain Python."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from airlake.llm import fingerprints, license_scan

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_documents():
    """Odd texts, copies, shared lines and licence phrases, all invented."""
    draw = random.Random(12)
    word = lambda: draw.choice(["Stone", "river", "été", "mit", "license", "MIT License", "cc-by", "GNU General  Public\nLicense", "日本", "a1"])
    line = lambda: " ".join(word() for _ in range(draw.randrange(1, 14)))
    shared = [line() for _ in range(6)]
    texts = ["\n".join(draw.choice([line(), line(), " " + draw.choice(shared).upper() + "\t"]) for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    texts += [None, "", " \n\t\n", "𐍈𐌰 😀 ab", texts[3], texts[3], "word " * 3000]
    return [(7 * i, t, "en" if i % 3 else "de", [None, "web", "books", "code"][i % 4], len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in made_up_documents()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(made_up_documents(), columns).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_licence_phrases(spark, folder, texts):
    found = {r.doc_id: r for r in license_scan.query(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWER))
        places = []
        for phrase, label in license_scan.PHRASES.items():
            phrase = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        r, starts = found[doc_id], [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_fingerprints_of_edited_texts(spark, folder, texts):
    found = {r.doc_id: r for r in fingerprints.query(spark, folder).collect()}
    assert found.keys() == texts.keys()
    ids, prints = sorted(texts), defaultdict(set)
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        text, r = texts[doc_id], found[doc_id]
        n = len(text) // 4
        edited = text[: len(text) - n] + texts[following][:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited))
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        assert text != texts[following] or r.near_next == 1
        if len(text) > 200:
            assert r.near_edited > 0.6
        prints[text].add(r.fingerprint)
        prints[edited].add(r.edited_fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    assert len({p for own in prints.values() for p in own}) == len(prints)
