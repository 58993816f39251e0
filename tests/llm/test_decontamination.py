"""Benchmark decontamination against a direct Python search."""

import random
import re

import pytest

from matchday.llm.decontamination import drop_contaminated, find_contamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    own, hit, longest = words(text), set(), {}
    for item, body in items:
        test = words(body)
        for i in range(len(own)):
            for j in range(len(test)):
                n = 0
                while i + n < len(own) and j + n < len(test) and own[i + n] == test[j + n]:
                    n += 1
                if n and n >= min(window, len(test)):
                    hit |= set(range(i, i + n))
                    longest[item] = max(longest.get(item, 0), n)
    return len(own), len(hit), {(str(k) if k is not None else None, n) for k, n in longest.items()}


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_same_as_direct_search(spark, part_bytes):
    rng = random.Random(3)
    vocabulary = ["a", "b", "C", "é", "漢", "x1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 4, 5, 12])))) for i in range(12)]
    items += [(12, None), (13, "..."), (None, "q r s t"), (14, items[0][1])]
    texts = [rng.choice([" ", ", "]).join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(120)]
    texts += [None, "", "zz Q-r.S\nt yy", items[3][1].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, bench, window=5, part_bytes=part_bytes).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, {(m.item_id, m.n_words) for m in r.matches}) for r in found}
    want = {i: expected(t, items, 5) for i, t in enumerate(texts)}
    assert got == want
    for r in found:
        for m in r.matches:
            test = next(words(t) for i, t in items if (None if i is None else str(i)) == m.item_id)
            assert words(texts[r.doc_id])[m.doc_word:][:m.n_words] == test[m.item_word:][:m.n_words]
    clean = drop_contaminated(docs, bench, window=5, part_bytes=part_bytes)
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[1]}


def test_odd_rows(spark, odd_documents):
    bench = spark.createDataFrame([(1, "same TEXT here and"), (2, None)], "item_id long, text string")
    docs = odd_documents.withColumnsRenamed({"lang": "n_hit", "source": "matches"})
    assert sorted(r.n_hit for r in find_contamination(docs, bench).collect()) == [0] * 7 + [4, 4]
    clean = drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2
    assert drop_contaminated(docs, bench.limit(0)).count() == docs.count()
    assert find_contamination(docs.limit(0), bench).count() == 0


def test_one_word_repeated_in_text_and_benchmark(spark):
    docs = spark.createDataFrame([(1, "license " * 100_000), (2, "a " + "b c " * 50_000)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "license " * 60_000), (2, "c b " * 30_000 + "a")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, [tuple(m) for m in r.matches]) for r in find_contamination(docs, bench).collect()}
    assert found == {1: (100_000, [("1", 0, 0, 60_000)]), 2: (100_000, [("2", 0, 2, 60_000)])}
