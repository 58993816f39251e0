"""Usable and current responses.

The current response of a request key is its usable reply with the latest
``fetched_at``, ties to the larger ``response_id``.  It is found with one
aggregation per key (``max_by`` over the fetch order), which combines
map-side: a key fetched thousands of times, such as the own manager's squad,
reaches the shuffle as one row per task instead of one row per fetch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_shape import with_reason
from ..sources.landing import FEED_TABLES, REQUEST_KEY, read_feed, read_table
from ..sources.storage import path_exists


def fetch_order():
    """Later fetch first: fetched_at, then the larger response_id."""
    return F.struct("fetched_at", "response_id")


def classified_feed(spark: SparkSession, data_dir: str, feed: str,
                    extra: tuple[str, ...] = (), where=None) -> DataFrame:
    """One feed's replies with ``usable`` and ``reason``.

    ``where`` restricts the replies by request key before any body is
    parsed; it reaches the Parquet scan as a pushed filter.
    """
    replies = read_feed(spark, data_dir, feed, extra)
    if where is not None:
        replies = replies.where(where)
    return with_reason(replies, feed)


def latest_per_key(rows: DataFrame, keys: list[str],
                   order=None) -> DataFrame:
    """Keep, per key, the row with the greatest fetch order.

    ``order`` defaults to (fetched_at, response_id).  Rows loaded twice are
    identical, so duplicates cannot change the result.
    """
    order = fetch_order() if order is None else order
    payload = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*payload), order).alias("__latest"))
            .select(*keys, "__latest.*"))


def current_responses_of(classified: DataFrame, keys: list[str] | None = None,
                         fail_without_usable: bool = False,
                         what: str = "request") -> DataFrame:
    """The current usable reply per request key.

    With ``fail_without_usable`` a key that has replies but none usable
    fails the job, naming the key; otherwise such keys are dropped.
    """
    keys = keys or REQUEST_KEY
    payload = [c for c in classified.columns if c not in keys and c not in ("usable", "reason")]
    usable_order = F.when(F.col("usable"), fetch_order())
    grouped = (classified.groupBy(*keys)
               .agg(F.max_by(F.struct(*payload), usable_order).alias("__current"),
                    F.count_if(F.col("usable")).alias("__n_usable")))
    if fail_without_usable:
        key_text = F.concat_ws(", ", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("null"))) for k in keys])
        grouped = grouped.withColumn(
            "__n_usable",
            F.when(F.col("__n_usable") == 0,
                   F.raise_error(F.concat(F.lit(f"no usable {what} response for "), key_text)))
            .otherwise(F.col("__n_usable")))
    return (grouped.where(F.col("__n_usable") > 0)
            .select(*keys, "__current.*"))


def current_feed(spark: SparkSession, data_dir: str, feed: str,
                 fail_without_usable: bool = False,
                 extra: tuple[str, ...] = (), where=None) -> DataFrame:
    """The current usable reply per request key of one feed."""
    return current_responses_of(classified_feed(spark, data_dir, feed, extra, where),
                                fail_without_usable=fail_without_usable, what=feed)


def without_usable_reply(requests: DataFrame, data_dir: str) -> DataFrame:
    """The planned requests that no landed reply answers usably, by feed, gameweek and manager."""
    spark = requests.sparkSession
    landed = [feed for feed, table in FEED_TABLES.items() if path_exists(spark, f"{data_dir}/{table}.parquet")]
    if not landed:
        return requests
    answered = reduce(DataFrame.unionByName, [
        classified_feed(spark, data_dir, feed).where("usable").select(*REQUEST_KEY) for feed in landed])
    answered = answered.distinct().toDF(*[f"__{k}" for k in REQUEST_KEY])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in REQUEST_KEY])
    return requests.join(answered, same, "left_anti")


def store_validated(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store every reply once with its verdict, and return the verdicts.

    ``out_dir`` gets a landing table for each feed, with ``usable`` and ``reason``
    added, that the decoders read like the tables in ``data_dir``, and the side
    table ``quarantined_responses``.
    """
    for feed, table in FEED_TABLES.items():
        replies = with_reason(read_table(spark, data_dir, table).dropDuplicates(["response_id"]), feed)
        replies.write.mode("overwrite").parquet(f"{out_dir}/{table}.parquet")
    verdicts = mark_current(reduce(DataFrame.unionByName, [
        read_feed(spark, out_dir, feed, ("usable", "reason")).drop("body") for feed in FEED_TABLES]))
    verdicts.where("not usable").write.mode("overwrite").parquet(f"{out_dir}/quarantined_responses")
    return verdicts


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed reply, once, classified usable or quarantined.

    One row per (feed, response_id) with the reason for quarantine and a
    flag for the current reply of its request key.
    """
    frames = [classified_feed(spark, data_dir, feed) for feed in FEED_TABLES]
    classified = reduce(DataFrame.unionByName, frames)
    return mark_current(latest_per_key(classified.drop("body"), ["feed", "response_id"]))


def mark_current(distinct: DataFrame) -> DataFrame:
    """Add ``current``: the reply is the latest usable one of its request."""
    current = (distinct.where("usable")
               .groupBy(*[F.col(k).alias(f"__{k}") for k in REQUEST_KEY])
               .agg(F.max(fetch_order()).response_id.alias("current_id")))
    same_request = reduce(lambda a, b: a & b,
                          [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in REQUEST_KEY])
    joined = distinct.join(current, same_request, "left")
    return joined.select(
        "feed", "response_id", "gameweek", "manager_id", "fetched_at", "status",
        "usable", "reason",
        F.coalesce(F.col("response_id") == F.col("current_id"), F.lit(False)).alias("current"))
