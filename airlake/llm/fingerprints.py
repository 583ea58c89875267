"""Document fingerprints from prefix hashes.

A polynomial hash of every prefix of a text answers, by subtraction, whether
any two spans are equal, and a binary search over lengths finds how far two
texts agree.  A fingerprint keeps a few of these hashes, from the start and
from the end, so that the same search works on fingerprints alone.  It also
keeps the prefix hashes at places that the text around them picks, so that
passages between two differences, or moved ones, are found as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.tables import read_table, slices

#: Prime moduli below 2**31, so that products fit in 64 bits, and a base for each.
MODULI = (2147483647, 2147483629)
BASES = (911382323, 972663749)
GRID = 32
#: Inner spans start where the hash of the next ``WINDOW`` code points ends in
#: zero bits: at least ``LEAST_LEVEL``, and so many that ``CUTS`` places are left.
WINDOW, LEAST_LEVEL, CUTS = 12, 5, 256

CUT = np.dtype([("level", "u1"), ("prefix", ">u4"), ("place", ">u4")])

_INVERSE = pow(BASES[0], -1, MODULI[0])
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64) for _ in MODULI]
_inverses: list[np.ndarray] = [np.ones(1, dtype=np.uint64) for _ in MODULI]


def _grow(powers: np.ndarray, base: int, modulus: int, n: int) -> np.ndarray:
    """Powers of the base from 0 to ``n`` at least, doubling what is there."""
    while len(powers) <= n:
        step = np.uint64(pow(base, len(powers), modulus))
        powers = np.concatenate([powers, powers * step % np.uint64(modulus)])
    return powers


class PrefixHashes:
    """Hashes of all prefixes of a text, by code points, for two moduli."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self.sums = []
        for k, (base, modulus) in enumerate(zip(BASES, MODULI)):
            _powers[k] = _grow(_powers[k], base, modulus, self.n)
            _inverses[k] = _grow(_inverses[k], pow(base, -1, modulus), modulus, self.n)
            terms = (codes + np.uint64(1)) * _powers[k][: self.n] % np.uint64(modulus)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]))

    def span(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """62-bit hashes of the spans from ``start`` to ``end``; equal spans
        have equal hashes wherever they stand."""
        start, end = np.atleast_1d(start), np.atleast_1d(end)
        parts = []
        for sums, inverses, modulus in zip(self.sums, _inverses, MODULI):
            parts.append((sums[end] - sums[start]) % np.uint64(modulus) * inverses[start] % np.uint64(modulus))
        return parts[0] << np.uint64(31) | parts[1]

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from the two starts on."""
        same = lambda k: self.span(start, start + k)[0] == other.span(other_start, other_start + k)[0]
        return _last_true(same, min(self.n - start, other.n - other_start))


def _last_true(holds: Callable[[int], bool], most: int) -> int:
    """The largest k up to ``most`` for which ``holds``, if it does up to some
    k and not beyond; ``holds(0)`` is taken for granted."""
    low = 0
    while low < most:
        middle = (low + most + 1) // 2
        low, most = (middle, most) if holds(middle) else (low, middle - 1)
    return low


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def _step(n: int) -> int:
    """Distance between a fingerprint's hashes: a power of two that makes at
    most ``GRID`` of them, so that a longer text's are among a shorter's."""
    return 1 << max(0, (-(-n // GRID) - 1).bit_length())


def _cuts(hashes: PrefixHashes) -> str:
    """The level from which on all cuts are listed, then the cuts, in hexadecimal."""
    modulus, sums = np.uint64(MODULI[0]), hashes.sums[0]
    starts = np.arange(1, max(1, hashes.n - WINDOW + 1))
    windows = (sums[starts + WINDOW] - sums[starts]) % modulus * _inverses[0][starts] % modulus if len(starts) else sums[:0]
    picked = np.flatnonzero(windows & np.uint64((1 << LEAST_LEVEL) - 1) == 0)
    bits = windows[picked] | np.uint64(1 << 31)
    levels = np.log2(bits & (~bits + np.uint64(1))).astype(np.int64)  # zero bits at the end
    level = LEAST_LEVEL if len(levels) <= CUTS else int(np.sort(levels)[-CUTS - 1]) + 1
    kept = levels >= level
    at = starts[picked[kept]]
    cuts = np.empty(len(at), dtype=CUT)
    cuts["level"], cuts["prefix"], cuts["place"] = levels[kept], sums[at] % modulus, at
    return f"{level:02x}{cuts.tobytes().hex()}"


def fingerprint(codes: np.ndarray) -> str:
    """Length, hash of the whole, 16 bits each of the hashes of growing
    prefixes and suffixes, and the inner cuts, in hexadecimal."""
    hashes, n, step = PrefixHashes(codes), len(codes), _step(len(codes))
    ends = np.arange(step, n + 1, step)
    short = lambda spans: "".join(f"{h & 0xFFFF:04x}" for h in (spans ^ spans >> np.uint64(31)).tolist())
    whole = int(hashes.span(0, n)[0])
    zeros = np.zeros_like(ends)
    return f"{n:x}.{whole:016x}.{short(hashes.span(zeros, ends))}.{short(hashes.span(n - ends, zeros + n))}.{_cuts(hashes)}"


def _inner_spans(n: int, whole: int, cuts: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """A key (length and hash) of each span between cuts that reaches into the
    part from ``start`` to ``end``, and how much of it lies there."""
    _inverses[0] = _grow(_inverses[0], _INVERSE, MODULI[0], n)
    places = np.concatenate([[0], cuts["place"], [n]]).astype(np.int64)
    prefixes = np.concatenate([[0], cuts["prefix"], [whole >> 31]]).astype(np.uint64)
    a, b, modulus = places[:-1], places[1:], np.uint64(MODULI[0])
    hashes = (prefixes[1:] + modulus - prefixes[:-1]) % modulus * _inverses[0][a] % modulus
    inside = np.minimum(b, end) - np.maximum(a, start)
    reach = inside > 0
    return ((b - a).astype(np.uint64) << np.uint64(31) | hashes)[reach], inside[reach]


def _shared(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> int:
    """Length of the spans that both have, repeated ones paired in turn."""
    total = 0
    for key in set(one[0].tolist()) & set(other[0].tolist()):
        mine, theirs = (inside[keys == key].tolist() for keys, inside in (one, other))
        total += sum(map(min, mine, theirs))
    return total


def likeness(one: str, other: str) -> float:
    """The share of the longer text that it has in common with the other one,
    from 0 to 1, as far as the two fingerprints tell: their start, their end,
    and equal spans between, wherever these stand."""
    if one == other:
        return 1.0
    (n, whole, *ones, cuts), (m, other_whole, *others, other_cuts) = one.split("."), other.split(".")
    n, m = int(n, 16), int(m, 16)
    step = max(_step(n), _step(m))
    ends = []
    for a, b in zip(ones, others):
        at = lambda s, length, k: s[4 * (k * step // _step(length) - 1) :][:4]
        ends.append(step * _last_true(lambda k: at(a, n, k) == at(b, m, k), min(n, m) // step))
    common = sum(ends)
    if common < min(n, m):
        level = max(int(cuts[:2], 16), int(other_cuts[:2], 16))
        spans = []
        for length, hash_, text in ((n, whole, cuts), (m, other_whole, other_cuts)):
            listed = np.frombuffer(bytes.fromhex(text[2:]), dtype=CUT)
            spans.append(_inner_spans(length, int(hash_, 16), listed[listed["level"] >= level], ends[0], length - ends[1]))
        common += _shared(*spans)
    return min(common, min(n, m)) / max(n, m)


def in_order_with_next(docs: DataFrame, sections: int | None = None) -> DataFrame:
    """Lay out ``docs`` (``doc_id``, ``text``) so that every document is
    followed by the next one within its partition.

    Ids are cut into ``sections`` of about equal size.  The first document of
    each section is also copied to the end of the section before, marked
    ``extra``; the first of all goes to the end of the last one.  Documents
    with equal ids follow each other by a hash of their text; those without an
    id come first.  Texts are shuffled once.
    """
    spark = docs.sparkSession
    sections = sections or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / sections for i in range(1, sections)]
    bounds = np.unique(docs.approxQuantile("doc_id", shares, 0.25 / sections) if shares else [])

    @F.pandas_udf("int")
    def section(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(bounds, ids.fillna(0), side="right")))

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("digest")).withColumn("section", section("doc_id"))
    firsts = rows.groupBy("section").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id", "digest")).alias("first"))
    order = Window.orderBy("section")  # one row per section
    last = F.max("section").over(Window.partitionBy())
    firsts = firsts.select(
        F.col("first.doc_id").alias("_id"),
        F.col("first.digest").alias("_digest"),
        F.coalesce(F.lag("section").over(order), last).alias("before"),
    )
    rows = rows.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    own = F.struct(F.col("section"), F.lit(False).alias("extra"))
    copy = F.struct(F.col("before").alias("section"), F.lit(True).alias("extra"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))
    rows = rows.select("doc_id", "text", "digest", F.explode(places).alias("place")).select("doc_id", "text", "digest", "place.*")
    return rows.repartitionById(sections, F.col("section")).sortWithinPartitions("section", "extra", "doc_id", "digest")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text, of its edited version and of the next one."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    before = None  # id, code points, fingerprint
    for batch in slices(batches, "text", 4 << 20):
        out = []
        for doc_id, text, extra in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "extra"))):
            codes = codes_of(text)
            own = fingerprint(codes)
            if before:
                old_id, old, old_print = before
                n = len(old) // 4
                edited = np.concatenate([old[: len(old) - n], codes[:n]])
                edited_print = fingerprint(edited)
                utf8 = edited.astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
                sha = hashlib.sha256(utf8).hexdigest()
                near = likeness(old_print, edited_print), likeness(old_print, own)
                out.append((old_id, len(old), sha, old_print, edited_print, *near))
            before = None if extra else (doc_id, codes, own)
        if out:
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``fingerprint`` of each whole ``text``.  A null
    text counts as empty; equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda text: fingerprint(codes_of(text)))

    return docs.withColumn("fingerprint", of("text"))


def query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well fingerprints tell an edited copy from another document.

    The edited copy has its last quarter replaced by the start of the next
    document.
    """
    docs = read_table(spark, source_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    columns = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return in_order_with_next(docs).select("doc_id", "text", "extra").mapInArrow(_compare, columns)
