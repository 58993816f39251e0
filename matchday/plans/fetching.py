"""Jobs that plan and perform API fetches for the tracked managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.validation import without_usable_reply
from ..session import fresh_dir, stored
from ..sources import fetch, landing
from .season import HORIZON, LAST_GAMEWEEK


def fetch_request_plan(spark: SparkSession, data_dir: str,
                       base_url: str = fetch.DEFAULT_BASE_URL) -> DataFrame:
    """Store the requests for every gameweek and tracked manager, one row per URL, and return them."""
    tracked = landing.read_table(spark, data_dir, "tracked_managers")
    plan = fetch.request_plan(spark, tracked, list(range(1, LAST_GAMEWEEK + 1)), HORIZON,
                              base_url, LAST_GAMEWEEK)
    return stored(plan, "requests")


def fetch_payloads(spark: SparkSession, data_dir: str,
                   base_url: str = fetch.DEFAULT_BASE_URL) -> DataFrame:
    """Fetch the stored requests from the API, land the replies once and return them.

    Without network access every reply lands with a null status and the
    connection error, which is what a failed fetch looks like downstream.
    """
    replies = fetch.fetch(fetch_request_plan(spark, data_dir, base_url), timeout=10.0)
    return fetch.land(replies, fresh_dir(spark, "landing"))


def fetch_missing(tracked: DataFrame, api: fetch.Api, folder: str, gameweeks: list[int], attempts: int = 3,
                  pause: float = 1.0, base_url: str = fetch.DEFAULT_BASE_URL) -> DataFrame:
    """Fetch what the landing tables in ``folder`` still lack for ``gameweeks``, and report each such request.

    Requests with a usable reply are not sent again, so a stopped run goes on where it
    was.  See ``fetch.fetch_in_rounds`` for the report.
    """
    plan = fetch.request_plan(tracked.sparkSession, tracked, gameweeks, HORIZON, base_url, LAST_GAMEWEEK)
    return fetch.fetch_in_rounds(without_usable_reply(plan, folder), api, folder, attempts, pause)
