"""Line dedup against a direct Python version."""

import random
from collections import Counter

from matchday.llm.line_dedup import drop_shared_lines

BLANK = " \t\n\x0b\f\r"


def expected(texts, min_documents):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))
    lines = [(t or "").split("\n") for t in texts]
    seen = Counter(k for own in lines for k in {key(x) for x in own} if k)
    return [("\n".join(kept := [x for x in own if seen[key(x)] < min_documents or not key(x)]), len(own),
             len(own) - len(kept)) for own in lines]


def test_same_as_direct_version(spark):
    rng = random.Random(1)
    pool = ["Menu", " menu\t", "MENU", "", "  ", "É", "é", "a", "b", "c d", *map(str, range(40))]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(150)] + [None, "", "\n", "Menu"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for least in (1, 3, 20):
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs, min_documents=least).collect()}
        assert [got[i] for i in range(len(texts))] == expected(texts, least)


def test_odd_rows_and_clashing_names(spark, odd_documents):
    docs = odd_documents.withColumnsRenamed({"lang": "n_lines", "source": "key", "n_chars": "row"})
    out = drop_shared_lines(docs, min_documents=2)
    assert out.columns == [*docs.columns, "n_lines_", "n_dropped"]
    rows = out.collect()
    assert len(rows) == docs.count()
    assert sorted(r.n_dropped for r in rows) == [0] * 7 + [2, 2]
    assert drop_shared_lines(docs.limit(0)).count() == 0
