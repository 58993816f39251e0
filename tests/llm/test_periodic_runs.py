"""Periodic runs against a direct Python version that tries every period."""

import random
import re

import pytest

from matchday.llm import periodic_runs


def expected(text):
    """(runs, collapsed text) by the definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, dropped = {}, set()
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                length = i + p - start
                if length >= max(6, 4 * p):
                    runs.setdefault((start, length), p)
                start = i + 1
    runs = sorted((*place, p) for place, p in runs.items())
    for start, length, p in runs:
        dropped |= set(range(start + p, start + length))
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def collapsed(docs):
    return {r.doc_id: ([tuple(run) for run in r.runs], r.text) for r in periodic_runs.collapse_runs(docs).collect()}


def noisy_repeats(rng):
    """Words of a small alphabet with periodic stretches, some broken by a changed word, some within others."""
    words = []
    for _ in range(rng.randint(0, 6)):
        base = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(1, 40))
        words += (base * 9)[:rng.randint(1, 9 * len(base))]
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "x"
    return rng.choice([" ", "\n\n", "\t "]).join(words) + rng.choice(["", " "])


@pytest.mark.parametrize("tile", [64, periodic_runs.TILE_WORDS])
def test_same_as_direct_version(tile, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    rng = random.Random(tile)
    texts = [noisy_repeats(rng) for _ in range(300)]
    codes, first = periodic_runs.coded_words(pa.array(texts))
    found = {}
    for periods, lows, highs in periodic_runs.equal_intervals(codes, int(max(first[1:] - first[:-1])) - 1):
        for p, low, high in zip(periods.tolist(), lows.tolist(), highs.tolist(), strict=True):
            found.setdefault(p, []).append((low, high))
    runs = set()
    for p, spans in found.items():
        spans.sort()
        start, end = spans[0]
        for low, high in [*spans[1:], (1 << 40, 0)]:
            if low > end:
                if end + p - start >= max(6, 4 * p):
                    runs.add((start, end + p - start, p))
                start, end = low, high
            end = max(end, high)
    assert runs == {(start + int(at), length, p) for text, at in zip(texts, first[:-1], strict=True)
                    for start, length, p in expected(text)[0]}


def test_runs_and_text_on_spark(spark):
    rng = random.Random(9)
    rows = [(i, noisy_repeats(rng)) for i in range(200)] + [(500, None), (501, " \n"), (502, "a  b\xa0c\td ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert collapsed(docs) == {i: expected(text) for i, text in rows}


def test_runs_longer_than_a_tile(spark):
    words = [f"w{i}" for i in range(30_000)]
    rows = [(1, " ".join(words[:10] + words * 5 + ["end"])), (2, "same " * 400_000), (3, " ".join(words * 3))]
    runs = collapsed(spark.createDataFrame(rows, "doc_id long, text string"))
    assert runs[1] == ([(10, 150_000, 30_000)], " ".join(words[:10] + words + ["end"]))
    assert runs[2] == ([(0, 400_000, 1)], "same")
    assert runs[3] == ([], rows[2][1])


def test_odd_and_empty_tables(spark, odd_documents):
    docs = odd_documents.withColumnsRenamed({"lang": "runs", "source": "key", "n_chars": "period"})
    out = periodic_runs.collapse_runs(docs)
    assert out.columns == [*docs.columns, "runs_"]
    got = sorted(((r.doc_id, r.text, [tuple(run) for run in r.runs_]) for r in out.collect()), key=repr)
    kept = {6: "word"}
    assert got == sorted(((r.doc_id, kept.get(r.doc_id, " ".join((r.text or "").split())), [(0, 30_000, 1)] * (r.doc_id in kept))
                          for r in docs.collect()), key=repr)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
