"""Near duplicates against all pairs compared directly."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from matchday.llm import jobs, near_dedup
from matchday.llm.columns import row_hash
from matchday.llm.near_dedup import components, drop_near_duplicates, near_duplicate_classes


def made_up_documents(rng):
    """Random word texts: singles, families edited in one or two places, a large family, and exact copies."""
    texts = []
    for family in range(40):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(rng.choice([3, 60, 120, 250]))]
        for _ in range(rng.choice([1, 1, 2, 5]) if family else 60):
            own = list(base)
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(len(own))] = f"e{rng.randint(0, 10 ** 6)}"
            texts.append(" ".join(own))
    return texts + texts[::7] + [None, "", "...", "..."]


def shingles(text):
    words = (text or "").replace(".", "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes_of(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_same_classes_as_all_pairs(spark):
    texts = made_up_documents(random.Random(5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = defaultdict(set)
    for i, g in enumerate(classes_of(texts)):
        want[g].add(i)
    rows = near_duplicate_classes(docs).join(docs.select("doc_id", row_hash(docs).alias("row")), "row").collect()
    got = defaultdict(set)
    for r in rows:
        got[bytes(r["class"]) if r["class"] else r.doc_id].add(r.doc_id)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == {min(g) for g in want.values()}


def test_registers_agree_with_probability_jaccard():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2 ** 64, 3000, np.uint64)
    hashes, text_of = np.concatenate([pool[:1000], pool[200:1200]]), np.repeat([0, 1], 1000)
    a, b = near_dedup.signatures(hashes, text_of, np.ones(2000, int), 2)
    assert abs((a == b).mean() - 800 / 1200) < 0.12


def test_repeated_passage_leaves_the_bands_alone():
    """Twice or 50 times the same passage: the distinct shingles are the same, and so must be all bands."""
    rest, passage = (" ".join(f"{kind}{i}" for i in range(n)) for kind, n in (("r", 140), ("p", 60)))
    texts = [" ".join([rest] + [passage] * times) for times in (2, 50)]
    assert shingles(texts[0]) == shingles(texts[1])
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(texts)], ["row", "text"])
    once, often = (bands for b in near_dedup._print_documents(iter([batch])) for bands in b.column(2).to_pylist())
    assert once == often


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_odd_rows(spark, odd_documents):
    docs = odd_documents.withColumnsRenamed({"lang": "row", "source": "body", "n_chars": "class"})
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_report_has_one_row_for_each_document(spark, odd_documents, tmp_path):
    odd_documents.union(odd_documents.where("doc_id = 1")).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [tuple(r) for r in jobs.near_duplicates(spark, str(tmp_path)).where("doc_id is not null").collect()]
    assert sorted(rows) == [(1, 1, 4)] * 4 + [(2, 2, 1), (3, 3, 1), (6, 6, 1), (7, 7, 1), (8, 8, 1)]


def test_copies_of_single_members_of_a_large_group(spark):
    """200 texts differ in their last word; 20 more are each near one of them, but to none of the others."""
    base = [f"w{i}" for i in range(203)]
    texts = [[*base, f"end{i}"] for i in range(200)]
    texts += [base[:50] + [f"own{i}x{j}" for j in range(18)] + base[68:] + [f"end{i}"] for i in range(20)]
    texts = [" ".join(t) for t in texts]
    sets = [shingles(t) for t in texts]
    assert all([i for i in range(200) if len(sets[i] & y) >= 0.8 * len(sets[i] | y)] == [k] for k, y in enumerate(sets[200:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicate_classes(docs).select("class").distinct().count() == 1
