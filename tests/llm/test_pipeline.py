"""The stages run in order on odd documents, and each takes effect."""

import corpus_pipeline


def test_stages_on_odd_documents(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (6, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "x y z")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[:5] == odd_documents.columns, name
    assert docs.columns[5:] == ["repetition"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
