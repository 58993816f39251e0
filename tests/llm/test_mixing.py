"""Source mixing: targets against a direct water fill, and words taken near the targets."""

import pytest
from pyspark.sql import functions as F

from matchday.llm import mixing


def filled(sizes, weights, epochs=3.0):
    """Clamp and share again until nothing is above its cap."""
    target, open_ = {}, set(sizes)
    while open_:
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > epochs * sizes[s]}
        if not over:
            return target | share
        target |= {s: epochs * sizes[s] for s in over}
        open_ -= over
    return target


def test_targets_and_words_taken(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', 1 + cast(id % 50 as int))").alias("text"),
        F.expr("case when id % 3 = 0 then 'hot' when id % 100 = 1 then 'tiny' when id % 7 = 1 then null "
               "else concat('s', id % 5) end").alias("source"))
    drawn = mixing.draws(docs)
    sizes = {r.source: r[1] for r in drawn.groupBy("source").agg(F.sum("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = filled(sizes, {s: 1.0 + i % 3 for i, s in enumerate(order)})
    plan = {r.source: r for r in mixing.plan_mix(drawn, mixing.cycled_weights(drawn)).collect()}
    assert {s: r.target for s, r in plan.items()} == pytest.approx(want)
    mix = mixing.mix_sources(docs)
    taken = {r.source: r.n for r in mix.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert all(abs(taken[s] - want[s]) <= 50 for s in want)
    assert mix.agg(F.max("repetition")).first()[0] == 3
    key = F.sum(F.xxhash64("doc_id", "repetition") % 1000)
    assert mix.agg(key).first() == mixing.mix_sources(docs.repartition(5)).agg(key).first()


def test_odd_rows(spark, odd_documents):
    docs = odd_documents.withColumnsRenamed({"lang": "repetition", "n_chars": "slot"})
    mix = mixing.mix_sources(docs)
    assert mix.columns == [*docs.columns, "repetition_"]
    assert mix.count() > 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    weights = spark.createDataFrame([("a", None), ("b", 1.0), ("zz", 9.0)], "source string, weight double")
    assert {r.source for r in mixing.mix_sources(docs, weights).select("source").distinct().collect()} == {"b"}
