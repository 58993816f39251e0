"""Operational jobs: the current-reply store, summary reads and the weekly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_shape import with_reason
from ..session import fresh_dir
from ..sources import landing, storage
from . import season

STORE_SCHEMA = "feed string, gameweek int, manager_id bigint, response_id bigint, fetched_at timestamp, body string"
STORE_COLUMNS = ["feed", "gameweek", "manager_id", "response_id", "fetched_at", "body"]


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The current reply of each request, or None before the first merge."""
    if not storage.path_exists(spark, path):
        return None
    return storage.read_latest(spark, path, STORE_SCHEMA, landing.REQUEST_KEY).select(*STORE_COLUMNS)


def merge_replies(spark: SparkSession, path: str, replies: DataFrame, feed: str) -> None:
    """Upsert one batch of landed replies of a feed into the current-reply store.

    The store holds, per request key, the usable reply with the latest
    fetch order.  A key's row is replaced only by a later reply, so merging
    batches in any order, or the same batch twice, gives the same store.
    """
    batch = with_reason(replies, feed).where("usable").select(*STORE_COLUMNS)
    storage.merge_latest(batch, path, landing.REQUEST_KEY, ["feed", "gameweek"])


def current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-reply store by merging each landing table as a batch.

    The last batch is merged a second time to show a replay changes nothing.
    """
    path = fresh_dir(spark, "current_responses")
    feeds = list(landing.FEED_TABLES)
    for feed in feeds + feeds[-1:]:
        merge_replies(spark, path, landing.read_feed(spark, data_dir, feed), feed)
    return read_store(spark, path)


def summary_partition(spark: SparkSession, root: str, season_name: str | int,
                      gameweek: int) -> DataFrame:
    """One stored gameweek of the summary, with the gameweek as a column."""
    return season.read_summary(spark, root, season_name, gameweek)


def season_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly chain from empty storage to the published 2026 season table."""
    root = fresh_dir(spark, "season_refresh")
    return season.refresh_season(spark, data_dir, root, 2026,
                                 manager_id=season.OWN_MANAGER_ID,
                                 gameweeks=list(range(1, season.LAST_GAMEWEEK + 1)),
                                 horizon=season.HORIZON,
                                 table_location=f"{root}/tables/2026_gw_summary")
