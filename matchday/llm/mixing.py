"""Mixing the sources of a corpus to target weights.

Every source is due a share of the mix by its weight, but may be repeated only
``max_epochs`` times.  Sources that reach that cap are clamped to it and their
excess goes to the others by weight, until none is above its cap.  A source
whose target is 2.4 times its size is then taken twice whole, and a seeded
choice of its documents, 0.4 of its words, a third time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.columns import SPACED_WORD, free_name, row_hash
from matchday.session import stored

MAX_EPOCHS = 3.0
WEIGHT_CYCLE = (1.0, 2.0, 3.0)
SEED = 20
# A source's documents are drawn in the order of 65,536 hash slots, so the last
# slot that is taken decides over one document, or 1/65,536 of a large source.
SLOTS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def draws(docs: DataFrame, source: str = "source", text: str = "text", seed: int = SEED) -> DataFrame:
    """(source, slot, size) of each document, without its text."""
    return docs.select(F.col(source).alias("source"), slot(docs, seed), word_count(F.col(text)).alias("size"))


def slot(docs: DataFrame, seed: int = SEED) -> Column:
    return F.pmod(row_hash(docs, seed), F.lit(SLOTS)).cast("int").alias("slot")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """(source, weight) with the cycle's weights dealt in code-point order, null last.

    The order is numbered range by range, so no task holds all sources.
    """
    by_name = F.col("source").asc_nulls_last()
    ranges = stored(sources.select("source").distinct().repartitionByRange(by_name)
                    .withColumn("range", F.spark_partition_id()), "source-order")
    before = (ranges.groupBy("range").count()
              .select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(by_name)) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranges.join(before, "range").select(
        "source", F.element_at(weights, (F.pmod(place, F.lit(len(cycle))) + 1).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS, total: float | None = None) -> DataFrame:
    """Add ``target`` to (source, source_size, weight); ``total`` defaults to all sizes.

    Only the fill level travels through the driver: one aggregate for each time
    that further sources reach their caps.  A null or negative weight counts as 0.
    If all caps together are below ``total``, every source with a weight gets its cap.
    """
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = cap <= weight * F.lit(level)
        clamped, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        if not free:
            break
        rest = (total - (clamped or 0.0)) / free
        if rest <= level * (1 + 1e-12):
            break
        level = rest
    return sources.withColumn("target", F.least(cap, weight * F.lit(level)))


def plan_mix(drawn: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: (source, source_size, target, whole, last_slot).

    ``drawn`` holds (source, slot, size).  Every document of the source is taken
    ``whole`` times, and once more if its slot is at most ``last_slot``.
    """
    slots = stored(drawn.groupBy("source", "slot").agg(F.sum("size").alias("size")), "mix-slots")
    sizes = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    filled = water_fill(stored(
        sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
        .select("source", "source_size", "weight"), "mix-sources"), max_epochs)
    epochs = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    epochs = F.when(F.abs(epochs - F.round(epochs)) < 1e-9, F.round(epochs)).otherwise(epochs)
    due = filled.withColumn("whole", F.floor(epochs)).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))
    # A slot is taken if that brings the words taken nearer to the words due.
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("slot"))
    middles = slots.select(F.col("source").alias("named"), "slot", (upto - F.col("size") / 2).alias("middle"))
    taken = F.max(F.when(F.col("middle") < F.col("rest"), F.col("slot")))
    return stored(due.join(middles, F.col("source").eqNullSafe(F.col("named")))
                  .groupBy("source", "source_size", "target", "whole")
                  .agg(F.coalesce(taken, F.lit(-1)).alias("last_slot")), "mix-plan")


def times_taken() -> Column:
    """How often the mix takes a document, from its slot and its source's plan."""
    return (F.col("whole") + (F.col("slot") <= F.col("last_slot")).cast("int")).cast("int")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", text: str = "text",
                max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it.

    Rows keep their columns and get ``repetition``, counted from 1 (with
    underscores appended if that name is taken).  ``weights`` holds (source,
    weight), where a missing source weighs 0; by default the sources weigh 1, 2
    and 3 in turn.  Null is a source of its own.  Documents without words belong
    to the mix like others of their slot.  Equal rows are drawn together.  An
    empty table gives an empty mix.
    """
    drawn = draws(docs, source, text, seed)
    weights = cycled_weights(drawn) if weights is None else weights
    plan = plan_mix(drawn, weights, max_epochs).withColumnRenamed("source", "named")
    number = free_name(docs, "repetition")
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), slot(docs, seed))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("named")))
            .withColumn("times", times_taken()).where("times > 0")
            .select("row.*", F.explode(F.sequence(F.lit(1), F.col("times"))).alias(number)))
