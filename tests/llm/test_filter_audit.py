"""The filter audit against a direct Python version that applies every order to every document."""

import random
import re
from collections import Counter
from itertools import permutations

from matchday.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"
COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(rows):
    """(source, failed letters, doc_id) of each row."""
    out = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 50 else set()
        failed |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        failed |= {"D"} if re.search("[#$%&*|]", text) else set()
        smaller = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        out.append((source or "", failed | ({"E"} if smaller else set()), doc_id))
    return out


def expected(rows, labels):
    good, toxic = ({i for i, *flags in labels if flags[k] == 1} for k in (0, 1))
    out, shapley = {}, Counter()
    marked = failures(rows)
    for part in {p for p, _, _ in marked}:
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                n = Counter()
                for _, failed, doc_id in (m for m in marked if m[0] == part):
                    gone = failed & set(order[:step - 1])
                    removed = letter in failed and not gone
                    n["kept"] += not gone and not removed
                    n["removed"] += removed
                    n["redundant"] += letter in failed and bool(gone)
                    n["unique_fails"] += failed == {letter}
                    n["good_lost"] += removed and doc_id in good
                    n["toxic_lost"] += removed and doc_id in toxic
                out[part, order, step] = n
                shapley[part, letter] += n["removed"]
    for (part, order, step), n in out.items():
        n["shapley"] = shapley[part, order[step - 1]]
    return {key: tuple(n[c] for c in COLUMNS) for key, n in out.items()}


def audited(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marks = filter_audit.failed_filters(docs)
    cells = filter_audit.count_cells(marks, spark.createDataFrame(labels, LABELS))
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS)
            for r in filter_audit.audit_filters(cells).collect()}


def test_same_as_direct_version(spark):
    rng = random.Random(4)
    pool = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(60):
        words = rng.choices(pool[:rng.choice([20, 300])], k=rng.choice([0, 10, 49, 50, 80]))
        words += rng.choices(["#", "LOUD CAPITALS " * 9, "end", ""], k=2)
        rows.append((i, rng.choice([" ", "\n", " \x0b "]).join(words), rng.choice(["web", "books", "", None])))
    rows += [(100 + i, rows[rng.randrange(60)][1], "web") for i in range(20)]
    rows += [(3, None, "web"), (7, "", None), (200, "", "books"), (None, "", "books"), rows[5], rows[5]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)]
    assert audited(spark, rows, [*labels, labels[0]]) == expected(rows, labels)


def test_odd_and_empty_tables(spark, odd_documents):
    labels = spark.createDataFrame([], LABELS)
    docs = odd_documents.withColumnsRenamed({"lang": "mask", "n_chars": "part"})
    cells = filter_audit.count_cells(filter_audit.failed_filters(docs), labels)
    last = filter_audit.audit_filters(cells).where("step = 5 and filter_order = 'ABCDE'").collect()
    assert sorted(r.part for r in last) == ["", "a", "b", "c"]
    assert all(r.kept == 0 for r in last)
    assert filter_audit.audit_filters(cells.limit(0)).count() == 0
