"""Passage dedup against a direct Python version."""

import random

from pyspark.sql import functions as F

from matchday.llm.passage_dedup import cut_repeated_passages, shared_pieces


def expected(rows, length):
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i:i + length]] = min(key, first.get(data[i:i + length], key))
    out = {}
    for key, text in rows:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - length + 1) if first[data[i:i + length]] < key for j in range(i, i + length)}
        spans = sum(j - 1 not in gone for j in gone)
        out[key] = bytes(b for j, b in enumerate(data) if j not in gone), len(gone), spans
    return out


def test_same_as_direct_version(spark, odd_documents):
    rng = random.Random(8)
    parts = ["".join(rng.choices("abcdé ", k=rng.randint(15, 90))) for _ in range(30)] + ["x" * 70, "ab" * 40]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 5)))) for i in rng.sample(range(1000), 120)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for length in (20, 50):
        got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in cut_repeated_passages(docs, length=length).collect()}
        assert got == expected(rows, length)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in cut_repeated_passages(docs, frequent=1).collect()}
    assert got == expected(rows, 50)
    assert cut_repeated_passages(odd_documents).count() == odd_documents.count()
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_text_travels_in_pieces(spark):
    rng = random.Random(3)
    copied, own = ("".join(rng.choices("abcdefgh ", k=20_000)) for _ in range(2))
    rows = spark.createDataFrame([(1, 1, copied), (2, 2, copied), (3, 3, own)], "place long, row long, text string")
    pieces = shared_pieces(rows, 50)
    assert pieces.where("place = 3").count() == 0
    passages = pieces.where("place < 3").agg(F.sum(F.octet_length("piece") - 49)).first()[0]
    assert passages == 2 * (20_000 - 49)
    assert pieces.count() < passages / 8
