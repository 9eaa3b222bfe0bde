"""Token counts of documents through a cache of counts by content digest."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import stored, whole_text
from parcelflow.llm.token_ids import token_ids

_CACHE_SCHEMA = "version string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: counts of another version never answer for this one."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _cached_counts(spark, cache_dir: str, version: str) -> DataFrame:
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    there = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    cache = spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir) if there else spark.createDataFrame([], _CACHE_SCHEMA)
    # Two runs may have stored the same text at the same time.
    return (cache.filter(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer: str, cache_dir: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` to each (doc_id, text) row.

    A text's digest is looked up among the counts stored in `cache_dir` for
    this tokenizer version; each distinct text without a count is encoded once
    (again only for rows that repeat both its id and its text), and its count is
    appended there for later runs. Only one copy of a missing
    text is shuffled, by the id of the document that stands for it, so a text
    that fills a third of the table is no heavy key.

    NULL counts as the empty text (0 tokens). Rows with equal ids or texts each
    get their count; other columns are left out. An empty table gives no rows.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text().alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keys = stored(rows.select("row", "doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    one_each = keys.groupBy("digest").agg(F.min("n_bytes").alias("n_bytes"), F.min("doc_id").alias("doc_id"))
    misses = one_each.join(_cached_counts(spark, cache_dir, version), "digest", "left_anti")
    texts = (docs.select("doc_id", whole_text().alias("text"))
             .join(misses.select(F.col("doc_id").alias("id"), "digest").hint("shuffle_hash"),
                   F.col("doc_id").eqNullSafe(F.col("id"))
                   & (F.unhex(F.sha2("text", 256)) == F.col("digest"))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = token_ids(tokenizer)
        for batch in batches:
            counts = [len(ids(text)) // 4 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column("digest"), pa.array(counts, pa.int64())],
                names=["version", "digest", "n_tokens"])

    texts.select("text", "digest").mapInArrow(encode, _CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    counts = _cached_counts(spark, cache_dir, version)
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
