"""Jobs over the corpus tables: each applies one operator to a whole table and reports compact columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import (decontamination, lexical_search, near_duplicates, packing, page_text, personal_data,
                            repeated_passages, spot_signatures, suffix_model, token_counts, toxicity, url_filter, whitening)
from parcelflow.llm.storage import corpus_table
from parcelflow.session import work_dir


TOXIC = 0.7


def id_remainder(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how like it an edited copy and the next document are."""
    rows = spot_signatures.fingerprint_edits(corpus_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.as_fingerprint(F.col("signatures")).alias("fingerprint"),
        spot_signatures.as_fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        spot_signatures.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))


def document_packing(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    return packing.place_documents(corpus_table(spark, tables_dir, "documents"),
                                   tokenizer or token_counts.default_tokenizer())


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    texts = page_text.extract_main_text(corpus_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is; a third of the ids is held out from learning."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(3) == 1
    labels = corpus_table(spark, tables_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 400 bytes, and what is left without it."""
    cut = repeated_passages.remove_repeated_passages(corpus_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document: counts by kind, and all spans."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    base = F.filter("personal_data", lambda s: s["strict"] == 1)
    rows = found.select("doc_id", "personal_data", base.alias("base"))
    return rows.select(
        "doc_id", *[F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}")
                    for k, name in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.as_text(F.col("personal_data")).alias("spans"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and of which items."""
    marked = decontamination.mark_benchmark_passages(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                                     corpus_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", decontamination.n_hit().alias("n_hit"),
                         F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                         decontamination.is_contaminated().alias("contaminated"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a model of the others; a seventh of the ids is held out from learning."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(7) == 2
    scored = suffix_model.score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = near_duplicates.near_duplicate_groups(corpus_table(spark, tables_dir, "documents"), 4, 4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                          cache_dir: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a 1024-token limit.

    Pass a lasting `cache_dir` to reuse counts between runs; by default each run
    has a cache of its own.
    """
    counts = token_counts.count_tokens(corpus_table(spark, tables_dir, "documents"),
                                       tokenizer or token_counts.default_tokenizer(),
                                       cache_dir or work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on the leading principal components, scaled to unit variance."""
    return whitening.whiten(corpus_table(spark, tables_dir, "embeddings"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page addresses to crawl, by rules and by what they tell about similar addresses."""
    return url_filter.judge_urls(corpus_table(spark, tables_dir, "pages"))
