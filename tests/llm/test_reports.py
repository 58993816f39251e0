"""Token counts, quality rules, licence notices and toxicity against direct versions."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from matchday.llm import jobs, license_scan, quality_rules, toxicity
from matchday.llm.token_count import TokenCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_token_counts_equal_the_library(spark, folder, odd_documents):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").union(
        odd_documents.select("doc_id", "text"))
    texts = docs.collect()
    got = sorted((r.n_tokens for r in count_tokens(docs, MODEL).collect()))
    assert got == sorted(len(library.encode(r.text or "")) for r in texts)
    rng, counter = random.Random(2), TokenCounter(open(MODEL, "rb").read())
    for _ in range(2000):
        text = "".join(rng.choices(["a", "b", "the", " ", "  ", "\n", "é", "漢", "\U0001f600", "<s>", "▁", "7", "in"], k=rng.randint(0, 12)))
        assert counter.count(text) == len(library.encode(text)), repr(text)


def direct_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
    covered = {j for i, w in enumerate(windows) if w in twice for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_rule_counts(spark, odd_documents):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a ", "b ", "c\n", "#x ", "é\t", "\n"], k=rng.randint(0, 60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(
        odd_documents.select("doc_id", "text").where("doc_id is null or doc_id < 7"))
    got = sorted(tuple(r) for r in quality_rules.apply_rules(docs).select(
        *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]).collect())
    assert got == sorted(direct_counts(r.text) for r in docs.collect())


def test_good_documents_pass_the_rules(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = jobs.rule_verdicts(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.1


def test_license_places(spark, odd_documents):
    rng = random.Random(6)
    pool = ["Under", "the", "MIT", "License", "apache", "version", "2", "cc", "by", "nc", "x"]
    whole = ["under the MIT license", "Apache License, Version 2", "CC BY-NC"]
    texts = [" ".join(rng.choice(pool) if rng.random() < 0.8 else rng.choice(whole) for _ in range(rng.randint(0, 40))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(docs, license_scan.PHRASES).collect()
    for r in found:
        words = re.findall("[a-z0-9]+", texts[r.doc_id].lower())
        want = {(i, at) for i, n in enumerate(license_scan.PHRASES) for at in range(len(words))
                if words[at:at + len(n.text.split())] == n.text.split()}
        assert {(x.notice, x.start) for x in r.found} == want and r.n_words == len(words)
    notice = "© 2020. Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."
    one = spark.createDataFrame([(1, notice)], "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    labels = [{x.label for x in r.found} for r in license_scan.scan_licenses(one).collect()]
    assert sorted(labels, key=len)[-1] == {"cc-by-nc"} and sum(map(bool, labels)) == 1
    assert license_scan.scan_licenses(one.limit(0)).count() == 0


def test_short_license_wordings(spark):
    texts = {"This work is licensed under the GNU General Public License, version 3.": {"gpl"},
             "Use it under the terms of the GNU Lesser General Public License.": {"lgpl"},
             "Nobody published the general terms.": set()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {x.label for x in r.found} for r in license_scan.scan_licenses(docs).collect()}
    assert found == dict(enumerate(texts.values()))


def test_license_words_repeated_in_a_long_text(spark):
    texts = ["license " * 200_000 + "under the MIT license", "under the mit license " * 50_000, "gnu general public " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.found for r in license_scan.scan_licenses(docs).collect()}
    assert [(x.label, x.start) for x in found[0]] == [("mit", 200_000)] and found[2] == []
    assert sorted(x.start for x in found[1]) == list(range(0, 200_000, 4))


def test_toxicity_on_held_out_documents(spark, odd_documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = {r.toxic: r.right for r in scores.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.98 and right[1] > 0.85
    model = toxicity.fit([], np.zeros(0, int))
    assert toxicity.score_documents(odd_documents, model).where("score between 0 and 0.5").count() == odd_documents.count()
