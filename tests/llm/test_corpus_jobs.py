"""Every corpus job over whole tables, with clean and with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelflow.llm import queries
from parcelflow.llm.storage import stored
from parcelflow.sources.tables import table_path

PER_DOCUMENT = [queries.document_fingerprints, queries.document_toxicity, queries.repeated_passage_removal,
                queries.document_personal_data, queries.benchmark_overlap, queries.near_duplicate_documents,
                queries.document_likelihood, queries.document_token_counts]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_one_row_for_each_document(spark, odd, job):
    assert job(spark, odd).count() == spark.read.parquet(table_path(odd, "documents")).count()


def test_one_row_for_each_page(spark, odd):
    assert queries.page_main_text(spark, odd).count() == spark.read.parquet(table_path(odd, "pages")).count()


def test_stages_keep_columns_and_only_drop_rows(spark, small):
    docs = spark.read.parquet(table_path(small, "documents"))
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small)
        assert out.columns == docs.columns
        kept = out.count()
        assert 0 < kept <= left
        docs, left = stored(out, "stage"), kept
    assert corpus_pipeline.run(spark, small).count() > 0


def test_stages_take_odd_rows_and_clashing_columns(spark, odd):
    names = ["toxicity", "row", "others", "n_words", "hit_spans", "personal_data", "a.b"]
    docs = spark.read.parquet(table_path(odd, "documents")).select("*", *[F.lit(c).alias(c) for c in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, odd), "stage")
        assert out.columns == docs.columns
        assert out.filter(F.concat_ws(",", *[f"`{c}`" for c in names]) != ",".join(names)).count() == 0
        assert 0 < out.count() <= docs.count()
        assert stage(spark, docs.limit(0), odd).count() == 0
        docs = out
    packed = corpus_pipeline.pack_sequences(spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), odd).count() == 0
