"""Token counts with a cache of digests.

Counting tokens is the dearest pass over a corpus, and most of a new crawl is
often known already.  Counts are kept in a table by the digest of the content
and the digest of the tokenizer's file; a run joins the texts to it, encodes
each distinct text that it lacks once, and appends those counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.encoding import WordCounts, tokenizer_path
from airlake.llm.tables import read_table, slices
from airlake.operators.tables import read_or_empty
from airlake.session import checkpoint_root, new_run_id
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

CACHE_SCHEMA = StructType(
    [StructField("digest", BinaryType()), StructField("n_tokens", LongType()), StructField("tokenizer", StringType())]
)

_counters: dict[str, WordCounts] = {}


def _counter(path: str) -> WordCounts:
    """One counter for each Python worker, so that tasks share what it knows."""
    if path not in _counters:
        _counters[path] = WordCounts(path)
    return _counters[path]


def _encode(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "content"):
            counts = _counter(tokenizer).counts(batch.column("content").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return run


def token_counts(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with columns ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space,
    readable on every executor; ``cache`` the folder of the table of counts,
    made when absent.  A null text counts as empty and has no tokens.
    Columns of ``docs`` are kept, except for older ones of those two names.

    Equal texts are encoded once, however many copies there are.  A run that
    stops before its append has finished adds nothing, and two runs that add
    the same digest do no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    known = read_or_empty(spark, cache, CACHE_SCHEMA).where(F.col("tokenizer") == version)
    misses = (
        docs.select(digest.alias("digest"), content.alias("content"))
        .join(known, "digest", "left_anti")
        .groupBy("digest")
        .agg(F.first("content").alias("content"))
    )
    counted = misses.mapInArrow(_encode(tokenizer), "digest binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    known = read_or_empty(spark, cache, CACHE_SCHEMA).where(F.col("tokenizer") == version)
    known = known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in ("n_bytes", "n_tokens")]).alias("row"),
        F.octet_length(content).cast("long").alias("n_bytes"),
        digest.alias("digest"),
    )
    return rows.join(known, "digest").select("row.*", "n_bytes", "n_tokens")


def query(spark: SparkSession, source_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    ``limit`` tokens.  Starts from an empty cache; regular jobs keep one."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    cache = f"{checkpoint_root(spark)}/token-counts/{new_run_id()}"
    counted = token_counts(docs, tokenizer_path("word_bpe_49k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
