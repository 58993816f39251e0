"""How filters of a corpus overlap: what each removes in every order of application.

A filter that looks strict may only repeat what an earlier one does, and one that
looks idle may be the only guard against some documents.  Each document is reduced
to the set of filters it fails, a bit mask; equal masks of a part are counted
together.  Each of these few cells is then folded through all orders of the
filters, and the effects of the cells are summed place by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.columns import WHITE_SPACE
from matchday.session import stored

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"

EFFECTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text, by letter, and whether it fails them."""
    words = F.split(F.btrim(text, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+")
    counts = F.transform(F.array(words), lambda w: F.struct(
        F.when(w[0] == "", F.lit(0)).otherwise(F.size(w)).alias("all"),
        F.when(w[0] == "", F.lit(0)).otherwise(F.size(F.array_distinct(w))).alias("distinct")))[0]
    return {
        "A": counts["all"] < MIN_WORDS,
        "B": 100 * counts["distinct"] < MIN_DISTINCT_PERCENT * counts["all"],
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


COPY_FILTER = "E"
FILTERS = "ABCD" + COPY_FILTER


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(key, part, mask) of each document; bit i of ``mask`` is set if it fails the filter FILTERS[i].

    A text that equals one with a smaller ``key`` fails the last filter.  The first
    document of each text is found by hash with partial sums, and documents meet
    these firsts by their own key, so many copies of one text stay spread.

    Null texts are empty, and null parts are the part ''.  Repeated rows are each
    judged, and none of them is a copy of the others; a null key is never a copy.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    mask = sum((F.when(fails, F.lit(1 << FILTERS.index(letter))).otherwise(F.lit(0))
                for letter, fails in text_failures(F.col("body")).items()), F.lit(0))
    rows = stored(docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), body.alias("body"))
                  .select("key", "part", F.unhex(F.sha2("body", 256)).alias("digest"), mask.alias("mask")), "text-failures")
    firsts = rows.groupBy("digest").agg(F.min("key").alias("key")).where("key is not null").withColumn("first", F.lit(True))
    copied = F.col("key").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["key", "digest"], "left").select(
        "key", "part", (F.col("mask") + F.when(copied, F.lit(1 << FILTERS.index(COPY_FILTER))).otherwise(0)).alias("mask"))


def count_cells(marks: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """(part, mask, n, good, toxic): how many documents of a part fail the same filters, and of them good and toxic ones.

    A document is good or toxic if any of its labels says so; others are neither.
    """
    known = labels.groupBy(F.col(key).alias("key")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    return marks.join(known, "key", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])


def effects_of_cell(orders: Column) -> Column:
    """The effects of a cell at each step of each order, all in one array.

    Each order is folded filter by filter; the state is whether the cell's documents
    are still there, and the effects so far.
    """
    def apply(state: Column, bit: Column) -> Column:
        here = state["here"]
        fails = F.col("mask").bitwiseAND(F.element_at(F.lit([1 << i for i in range(len(FILTERS))]), bit + 1)) > 0

        def weighted(hit: Column, weight: str = "n") -> Column:
            return F.when(hit, F.col(weight)).otherwise(F.lit(0).cast("long"))
        alone = fails & (F.bit_count("mask") == 1)
        step = F.struct(*[value.alias(name) for name, value in zip(EFFECTS, [
            weighted(here & ~fails), weighted(here & fails), weighted(~here & fails), weighted(alone),
            weighted(here & fails, "good"), weighted(here & fails, "toxic")], strict=True)])
        return F.struct((here & ~fails).alias("here"), F.concat(state["steps"], F.array(step)).alias("steps"))

    start = F.struct(F.lit(True).alias("here"), F.array().cast(
        f"array<struct<{', '.join(f'{name}: bigint' for name in EFFECTS)}>>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, apply, lambda state: state["steps"])))


def audit_filters(cells: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each part.

    ``cells`` are those of ``count_cells``.  Returns (part, filter_order, step, kept,
    removed, redundant, unique_fails, good_lost, toxic_lost, shapley), zeros included.
    ``redundant`` documents fail the filter but were removed before; ``shapley`` is
    what the filter removes, summed over all orders.  No cells, no rows.
    """
    orders = list(permutations(range(len(FILTERS))))
    steps = cells.select("part", F.posexplode(effects_of_cell(F.lit([list(order) for order in orders]))).alias("place", "e"))
    sums = steps.groupBy("part", "place").agg(*[F.sum(f"e.{name}").alias(name) for name in EFFECTS])
    names = F.lit(["".join(FILTERS[i] for i in order) for order in orders])
    named = sums.select("part", F.element_at(names, (F.floor(F.col("place") / len(FILTERS)) + 1).cast("int")).alias("filter_order"),
                        (F.col("place") % len(FILTERS) + 1).cast("int").alias("step"), *EFFECTS)
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(same_filter))
