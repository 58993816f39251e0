"""The quality classifier learns junk from labels and judges held-out documents."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from matchday.llm import jobs
from matchday.llm.quality_classifier import fit, fit_on_labels, keep_good, score, score_documents


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = jobs.quality_scores(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    hits = scores.join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert hits >= 0.95


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (8, 0), (99, 1), (None, 1), (3, None), (2, 7)], "doc_id long, quality int")
    model = fit_on_labels(odd_documents, labels)
    scores = score_documents(odd_documents, model)
    assert scores.count() == odd_documents.count()
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    assert keep_good(odd_documents, model, threshold=0.0).count() == odd_documents.count()
    assert keep_good(odd_documents.limit(0), model).count() == 0


def test_without_labels_and_in_any_batch():
    assert score(fit([], np.zeros(0, int)).weights(), pa.array(["a", None])).tolist() == [0.5, 0.5]
    texts = ["good text here", "b$$ a$$ d%%", "", "é", "ab"] * 3
    weights = fit(texts, np.array([1, 0, 1, 1, 0] * 3)).weights()
    alone = [score(weights, pa.array([t]))[0] for t in texts]
    assert np.allclose(alone, score(weights, pa.array(texts)))


def test_texts_shorter_than_a_run_of_characters():
    texts = ["x" * n for n in range(8)]
    weights = fit(texts, np.array([0, 1] * 4)).weights()
    assert np.allclose([score(weights, pa.array([t]))[0] for t in texts], score(weights, pa.array(texts)))


def test_report_scores_very_short_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, "abc" if i % 3 else "ünï") for i in range(1, 13)], "doc_id long, text string")
    docs.repartition(12).write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    rows = jobs.quality_scores(spark, str(tmp_path)).collect()
    assert len(rows) == 12 and all(0 <= r.score <= 1 for r in rows)
