"""Cleans a table of documents and packs it into training sequences.

Toxic documents, further members of near-duplicate groups and documents that
repeat a benchmark go; personal data is masked; what is left is packed. Every
stage but the last returns the columns that it was given, whatever their names,
and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from parcelflow.llm.queries import TOXIC, id_remainder
from parcelflow.llm.storage import corpus_table, stored
from parcelflow.llm.token_counts import default_tokenizer


def set_apart(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text`, and the other columns inside `others`, where no operator's own column can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that `set_apart` was given, in their order."""
    return docs.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. It learns from two thirds of the labelled ids.

    Documents without a text or an id are judged like all others; without labels of both kinds none is rejected.
    """
    labels = corpus_table(spark, tables_dir, "labels").filter(id_remainder(3) != 1)
    scored = toxicity.score_toxicity(set_apart(docs), toxicity.fit_toxicity(docs, labels))
    return put_back(scored.filter(F.col("toxicity") < TOXIC), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the first as the table is stored.

    Rows count one by one, also where ids repeat or are missing. Texts without words, NULL among them, are copies of each other.
    """
    rows = stored(set_apart(docs).withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"), 4, 4)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row"))
    return put_back(rows.join(first, "row", "left_semi"), docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items; those without words stay."""
    marked = decontamination.mark_benchmark_passages(set_apart(docs), corpus_table(spark, tables_dir, "benchmark"))
    return put_back(marked.filter(~decontamination.is_contaminated()), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in its place; `n_chars` follows the new text. NULL texts stay NULL."""
    found = personal_data.find_personal_data(set_apart(docs))
    masked = put_back(found.withColumn("text", personal_data.redacted(F.col("text"), F.col("personal_data"))), docs.columns)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2048 tokens."""
    return packing.place_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`, each reading what the one before it wrote."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
