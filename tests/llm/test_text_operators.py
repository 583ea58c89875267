"""Text operators against plain Python on small made-up rows: repeated rows,
null and empty texts, missing ids, ties, and columns whose names clash with
the operators' own."""

import os
import random
import re
import time
from collections import defaultdict

import pytest

from airlake.llm import fingerprints, license_scan, neighbours
from airlake.llm import  token_counts, url_filter
from airlake.llm.components import components
from airlake.llm.encoding import ByteLevelIds, tokenizer_path

COLUMNS = "doc_id long, text string, lang string, source string, size int, digest string, row string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randrange(2, 7)))
    base = [word() for _ in range(80)]
    texts = [" ".join(base), " ".join(base), " ".join(base[:78] + [word(), word()]), " ".join(base[:40] + [word() for _ in range(40)])]
    texts += [None, "", "   \n ", "One two", "one  TWO", "MIT License\na shared line here\nx", " A Shared LINE here \ny", "12 34!"]
    texts += ["\n".join(" ".join(word() for _ in range(9)) for _ in range(4)) for _ in range(12)]
    return texts + ["long " * 30000]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    rows = [(i, t, "en" if i % 2 else None, ["b", "a", None][i % 3], 1, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[0], rows[7], (None, "no id here at all", None, "a", 1, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_token_counts_equal_the_library_and_are_cached(docs, rows, nothing, tmp_path):
    from tokenizers import Tokenizer

    path, cache = tokenizer_path("word_bpe_49k.json"), str(tmp_path / "counts")
    library = Tokenizer.from_file(path)
    n_tokens = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}
    for _ in range(2):
        found = token_counts.token_counts(docs, path, cache)
        assert {r.doc_id: r.n_tokens for r in found.collect()} == n_tokens
        assert found.count() == len(rows)
    assert docs.sparkSession.read.parquet(cache).count() == len({r[1] or "" for r in rows})
    assert token_counts.token_counts(nothing, path, cache).count() == 0


@pytest.mark.parametrize("text", ["", " ", "a  b ", "x <|endoftext|> y", "été  日本 語", "don't  12345\n\n z"])
def test_fast_ids_equal_the_library(text):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    assert ByteLevelIds(path).ids(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_licence_phrases_and_changed_notices(spark, docs, rows, nothing):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [(p.label, p.first_word) for p in found[9].phrases] == [("mit", 0)]
    assert sum(len(r.phrases) for r in found.values()) == 1
    notice = "See below. " + license_scan.TEMPLATES["mit-text"].replace("free of charge", "at no cost")
    (changed,) = license_scan.scan_licenses(spark.createDataFrame([(1, notice)], "doc_id long, text string")).collect()
    assert [(s.label, s.first_word) for s in changed.spans] == [("mit-text", 2)]
    assert license_scan.scan_licenses(nothing).count() == 0


def test_whole_licences_and_later_parts():
    scanner = license_scan.LicenseScanner(license_scan.PHRASES, license_scan.TEMPLATES, 4, 0.6, 40)

    def spans(text):
        return [(scanner.labels[t], a, b, round(c, 2)) for t, a, b, c in scanner.scan(license_scan.words_of(text.encode()))[1]]

    for label, text in license_scan.TEMPLATES.items():
        n = len(license_scan.words_of(text.encode()))
        assert spans("Some code. " + text + " More code.") == [(label, 2, 2 + n, 1.0)], label
    mit = license_scan.TEMPLATES["mit"]
    (later,) = spans("code " + mit[mit.index("THE SOFTWARE IS") :])
    assert later[:2] == ("mit", 1) and 0.3 < later[3] < 0.6
    assert [s[0] for s in spans(mit + " other words " * 9 + mit)] == ["mit", "mit"]


def test_longest_runs_and_their_places_equal_brute_force():
    draw = random.Random(8)
    some = lambda n: [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(n))]
    for _ in range(60):
        templates, words = [some(14) for _ in range(3)], some(25) + [b"other"] + some(25)
        automaton = license_scan.TemplateAutomaton(templates)
        found = {end: (size, sorted(automaton.ends(state).tolist())) for end, size, state in automaton.runs(words)}
        for end in range(1, len(words) + 1):
            for size in range(end, 0, -1):
                run = words[end - size : end]
                at = [f + i + size for f, t in zip(automaton.first, templates) for i in range(len(t)) if t[i : i + size] == run]
                if at:
                    break
            assert found.get(end) == ((size, at) if at else None)


def test_spans_of_changed_templates_equal_brute_force():
    """Each word of the template stands in it once, so that the passages left
    by changes are the only runs; these are made up here."""
    draw = random.Random(9)
    template = [f"w{i}" for i in range(300)]
    scanner = license_scan.LicenseScanner({}, {"made-up": " ".join(template)}, 4, 0.6, 40)
    for _ in range(200):
        text, spans, at = ["x"] * draw.randrange(5), [], 0
        while at < len(template):
            n = min(draw.choice([2, 3, 4, 30, 70]), len(template) - at)
            if n >= 4:
                near = spans and len(text) - spans[-1][1] <= 32 and at - spans[-1][3] <= 32
                if near:
                    spans[-1][1:] = [len(text) + n, spans[-1][2] + n, at + n]
                else:
                    spans.append([len(text), len(text) + n, n, at + n])
            text += template[at : at + n]
            at += n + draw.choice([1, 5, 40])
            text += ["x"] * draw.choice([1, 5, 40])
        found = scanner.scan([w.encode() for w in text])[1]
        assert found == [(0, a, b, n / 300) for a, b, n, _ in spans if n >= 40]


@pytest.mark.parametrize("words", ["the terms of the ", "of the license ", "gnu general public license "])
def test_repetitive_texts_take_linear_time(words):
    scanner = license_scan.LicenseScanner(license_scan.PHRASES, license_scan.TEMPLATES, 4, 0.6, 40)
    start = time.process_time()
    places, spans = scanner.scan(license_scan.words_of((words * (1_000_000 // len(words))).encode()))
    assert time.process_time() - start < 60 and not spans
    assert len(places) == (1_000_000 // len(words) if "gnu" in words else 0)


def test_common_extensions_and_next_documents(docs, nothing):
    draw = random.Random(2)
    for _ in range(100):
        a, b = ("".join(draw.choice("ab") for _ in range(draw.randrange(30))) for _ in range(2))
        i, j = draw.randrange(len(a) + 1), draw.randrange(len(b) + 1)
        hashes = [fingerprints.PrefixHashes(fingerprints.codes_of(t)) for t in (a, b)]
        same = len(os.path.commonprefix([a[i:], b[j:]]))
        assert hashes[0].common_extension(i, hashes[1], j) == same
    ids = [(r.section, r.extra, r.doc_id) for r in fingerprints.in_order_with_next(docs, 4).collect()]
    own = [i for *_, i in sorted((s, e, -1 if i is None else i) for s, e, i in ids if not e)]
    assert own == sorted(own) and len(own) == docs.count()
    assert fingerprints.in_order_with_next(nothing, 4).count() == 0


def test_likeness_counts_what_lies_between_differences():
    draw = random.Random(4)
    passage = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    of = lambda text: fingerprints.fingerprint(fingerprints.codes_of(text))
    for n in (400, 5000, 60000):
        one, two = passage(n), passage(n)
        text = of(one + two)
        assert fingerprints.likeness(text, of("x" + one + "y" + two + "z")) > 0.75
        assert fingerprints.likeness(text, of(two + one)) > 0.75
        assert 0.3 < fingerprints.likeness(text, of(passage(n // 2) + two + passage(n // 2))) <= 0.5
        assert fingerprints.likeness(text, of(passage(2 * n))) < 0.05
    assert fingerprints.likeness(of(""), of("a")) == 0


def test_neighbours_equal_brute_force(spark, nothing):
    import numpy as np

    vectors = np.random.default_rng(4).standard_normal((400, 6)).round(1)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [1.0, None] * 3), (904, [9.0]), (None, [9.0] * 6), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=5, block=100).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 400, 20):
        products = vectors @ vectors[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-round(products[i], 9), i))[:5]
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 5 * 20
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest(empty, empty).count() == 0


def test_blocks_reach_aliases_unless_allowed(spark):
    urls = ["http://a.org/de/1", "http://b.org/x", "https://C.NET/y?q", "http://m.example.net/en/1", "http://d.org/z", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    edges = [(urls[0], urls[1]), (urls[1], urls[2]), (urls[4], urls[3]), (None, urls[4]), (urls[2], urls[2])]
    links = spark.createDataFrame(edges, "source string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, links).collect()}
    assert found == {
        0: ("a.org", "/de/1", None, "block"),
        1: ("b.org", "/x", None, "block"),
        2: ("c.net", "/y", "net/", "block"),
        3: ("m.example.net", "/en/1", "example.net/en/", "allow"),
        4: ("d.org", "/z", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_links_ignore_fragments_and_the_case_of_hosts(spark):
    pages = spark.createDataFrame([(1, "http://A.org/x#top"), (2, "http://a.org/X"), (3, None)], "page_id long, url string")
    links = spark.createDataFrame([("http://a.ORG/x#end", "http://b.NET/#y")], "source string, target string")
    judged = lambda pages, links: {r.page_id: r.verdict for r in url_filter.judge(pages, links).collect()}
    assert judged(pages, links) == {1: "block", 2: "allow", 3: "allow"}
    assert judged(pages, links.limit(0)) == {1: "allow", 2: "allow", 3: "allow"}
    assert judged(pages.limit(0), links) == {}


def test_relative_addresses_are_links(spark):
    expected = {
        "/new": "http://a.org/new",
        "//b.net/x": "http://b.net/x",
        "https://c.net/y": "https://c.net/y",
        "z?k=1": "http://a.org/de/z?k=1",
        "../up/./z": "http://a.org/up/z",
        "?k=2": "http://a.org/de/page?k=2",
    }
    tags = [f'<meta http-equiv="refresh" content="0; url={t}">' for t in expected] + ['<link rel="canonical" href="mailto:x">']
    pages = spark.createDataFrame([("http://a.org/de/page?q#f", "".join(tags))], "url string, html string")
    assert {r.target for r in url_filter.canonical_links(pages).collect()} == set(expected.values())


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(50, 90)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 50 for i in [*range(50, 90), 100]}
