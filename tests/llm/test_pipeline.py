"""The corpus pipeline as a whole."""

import corpus_pipeline


def test_stages_only_remove_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0
        docs = spark.createDataFrame(kept.toArrow(), docs.schema)
    tokens = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in tokens.collect()} == {r.doc_id for r in docs.collect()}
