"""Landed API responses.

Each feed lands in its own table, one row per HTTP reply with the request keys,
the HTTP status, the fetch time and the body exactly as received.  A request
can be fetched many times, and a reply can be loaded twice (same
``response_id``, identical row).  This module reads the four tables into one
common shape so validation and selection are written once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import path_exists

# Feed name -> landing table name.
FEED_TABLES = {
    "bootstrap": "bootstrap_responses",
    "live": "live_responses",
    "fixtures": "fixture_responses",
    "picks": "pick_responses",
}

# Request key of every feed: gameweek is null for bootstrap, manager_id is
# null except for picks.
REQUEST_KEY = ["feed", "gameweek", "manager_id"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """One feed's landing table in the common response shape.

    ``extra`` names further columns of the table to keep (``ingested_at``
    for picks).
    """
    raw = read_table(spark, data_dir, FEED_TABLES[feed])
    return to_response_shape(raw, feed, extra)


def to_response_shape(raw: DataFrame, feed: str,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Project a landing table onto the common response columns."""
    cols = set(raw.columns)
    gameweek = F.col("gameweek").cast("int") if "gameweek" in cols else F.lit(None).cast("int")
    manager = (F.col("manager_id").cast("bigint") if feed == "picks" and "manager_id" in cols
               else F.lit(None).cast("bigint"))
    return raw.select(
        F.lit(feed).alias("feed"),
        F.col("response_id").cast("bigint").alias("response_id"),
        gameweek.alias("gameweek"),
        manager.alias("manager_id"),
        F.col("fetched_at"),
        F.col("status").cast("int").alias("status"),
        F.col("body"),
        *[F.col(c) for c in extra],
    )


def read_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four landing tables as one DataFrame in the common shape."""
    frames = [read_feed(spark, data_dir, feed) for feed in FEED_TABLES]
    return reduce(DataFrame.unionByName, frames)


def dedup_loads(responses: DataFrame) -> DataFrame:
    """Collapse rows of a landing table loaded twice: one row per response_id.

    Rows sharing a response_id are identical, so any representative is the
    row; ``copies`` counts the loads.  The aggregation combines map-side, so
    a response loaded many times costs one row in the shuffle per task.
    """
    payload = [c for c in responses.columns if c != "response_id"]
    return (responses
            .groupBy("response_id")
            .agg(F.first(F.struct(*payload)).alias("r"),
                 F.count(F.lit(1)).cast("int").alias("copies"))
            .select("response_id", "r.*", "copies"))


def write_dedup_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the landing tables to ``out_dir`` with each reply once; return them in the common shape."""
    for table in FEED_TABLES.values():
        dedup_loads(read_table(spark, data_dir, table)).write.parquet(f"{out_dir}/{table}.parquet")
    written = [read_feed(spark, out_dir, feed, ("copies",)) for feed in FEED_TABLES]
    return reduce(DataFrame.unionByName, written)


def last_response_id(spark: SparkSession, folder: str) -> int:
    """The largest response_id in the landing tables of ``folder``; -1 without any."""
    tables = [path for table in FEED_TABLES.values() if path_exists(spark, path := f"{folder}/{table}.parquet")]
    last = [spark.read.parquet(path).agg(F.max("response_id")).first()[0] for path in tables]
    return max([-1, *[int(i) for i in last if i is not None]])


def append_rows(rows: DataFrame, path: str) -> None:
    """Append to the table in ``path`` in its own columns and types; without a table, ``rows`` are it."""
    if path_exists(rows.sparkSession, path):
        given = {c.lower() for c in rows.columns}
        rows = rows.select(*[(F.col(f.name) if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in rows.sparkSession.read.parquet(path).schema])
    rows.write.mode("append").parquet(path)
