from __future__ import annotations

import os

import corpus_pipeline
from made_documents import make_documents


def test_stages_keep_the_columns_and_pack_what_is_left(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    before, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, medium_dir).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
    assert docs.where("n_chars <> char_length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir)
    assert packed.select("doc_id").distinct().count() == before


def test_odd_and_empty_tables(spark, medium_dir, odd_documents, no_documents):
    for docs in (odd_documents, no_documents, make_documents(spark, [None, None])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            # each stage gets the odd rows, not only what others leave of them
            assert stage(spark, docs, medium_dir).columns == docs.columns
            assert stage(spark, docs, medium_dir).count() <= docs.count()
        assert corpus_pipeline.packed(spark, docs, medium_dir).where("start = 0").count() == docs.count()
