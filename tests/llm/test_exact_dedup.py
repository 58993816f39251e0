"""Exact dedup against a direct Python version."""

import random
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from matchday.llm import exact_dedup


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(plain, []).append((-len(text or ""), doc_id))
    out = []
    for plain, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1] is not None, m[1] or 0))
        out += [(doc_id, keep[1], len(members), (length, doc_id) == keep, sha256(plain.encode()).hexdigest())
                for length, doc_id in members]
    return sorted(out, key=repr)


def found(copies):
    return sorted((tuple(r) for r in copies.select("key", "keep", "size", "kept", "digest").collect()), key=repr)


def test_same_as_direct_version(spark):
    rng = random.Random(5)
    pool = [f"text number {i} é \U0001f600" for i in range(40)]
    rows = [(i, rng.choice(pool).replace(" ", rng.choice([" ", "\t", " \n ", ""]))) for i in range(400)]
    rows += [(1000 + i, f"alone {i}") for i in range(100)] + [(2000, None), (2001, ""), (2002, " \n"), (2003, "\xa0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    for capacity in (3, 1 << 20):
        assert found(exact_dedup.find_copies(docs, capacity=capacity)) == expected(rows)


def test_directory_splits_overfull_buckets_only(spark):
    # Slots 0-99 hold one entry each, slot 40000 holds 50 that no bit can part.
    first = [i << (64 - exact_dedup.DIRECTORY_BITS) for i in range(100)]
    last = [(40000 << (64 - exact_dedup.DIRECTORY_BITS)) - (1 << 64) + i for i in range(50)]
    entries = spark.createDataFrame([(h,) for h in first + last], "hash long")
    buckets = {r.slot: r.bucket for r in exact_dedup.bucket_directory(entries, 30).collect()}
    # Buckets of 32 slots hold too much, but for the last of the first hundred.
    assert Counter(buckets[i] for i in range(100)) == {(1 << 12) + i: 16 for i in range(6)} | {(1 << 11) + 3: 4}
    assert buckets[40000] == (1 << exact_dedup.DIRECTORY_BITS) + 40000
    assert exact_dedup.bucket_directory(entries, 1000).select("bucket").distinct().count() == 1


def test_hot_text_and_kept_rows(spark):
    rows = [(i, "the same text" + " " * (i == 700)) for i in range(1500)] + [(i, f"own {i}") for i in range(1500, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x"))
    assert found(exact_dedup.find_copies(docs)) == expected(rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [700, *range(1500, 3000)]


def test_odd_and_empty_tables(spark, odd_documents):
    docs = odd_documents.withColumnsRenamed({"lang": "hash", "source": "digest", "n_chars": "keep"})
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found(exact_dedup.find_copies(docs)) == expected(rows)
    assert exact_dedup.drop_copies(docs).count() == 5
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0
