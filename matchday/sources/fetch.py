"""The request plan and the fetch job that lands raw replies.

The plan is a DataFrame of distinct URLs built from the tracked managers and
the chosen gameweeks.  The fetch job spreads the URLs over a bounded number
of tasks and calls a transport for each; every reply is landed with its
request keys, status, fetch time and body exactly as received, beside a
verdict whether it can be used.  A task retried by Spark fetches its URLs
again, which is safe because landing keeps every reply and the current one is
chosen later by fetch order.

An ``Api`` takes planned requests and returns their replies; a request may
stay without one.  ``http_api`` asks the network, ``recorded_api`` a table of
replies that an earlier run saved.
"""

from __future__ import annotations

import http.client
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_shape import with_reason
from ..session import stored
from .landing import FEED_TABLES, append_rows, last_response_id

DEFAULT_BASE_URL = "https://fantasy-feed.invalid/api"
PLAN_COLUMNS = ["feed", "gameweek", "manager_id", "url"]
HEADERS = {"User-Agent": "matchday-fetch/1"}
REDIRECTS = (301, 302, 303, 307, 308)

Transport = Callable[[str, float], tuple]
Api = Callable[[DataFrame], DataFrame]


def tracked_manager_ids(tracked: DataFrame) -> DataFrame:
    """Managers with a tracked row that has not been removed."""
    return tracked.where(F.col("removed_at").isNull()).select("manager_id").distinct()


def request_plan(spark: SparkSession, tracked: DataFrame, gameweeks: list[int] | None = None,
                 horizon: int = 5, base_url: str = DEFAULT_BASE_URL,
                 last_gameweek: int = 38) -> DataFrame:
    """One row per distinct URL a run must fetch.

    One bootstrap request; per selected gameweek a live request; each
    fixture event g+1..g+horizon (at most ``last_gameweek``) once; and per
    selected gameweek and tracked manager a picks request.
    """
    base = base_url.rstrip("/")
    gws = sorted(set(int(g) for g in (range(1, last_gameweek + 1) if gameweeks is None else gameweeks)))
    events = sorted({g + k for g in gws for k in range(1, horizon + 1) if g + k <= last_gameweek})
    no_gw, no_mgr = F.lit(None).cast("int"), F.lit(None).cast("bigint")
    boot = spark.range(1).select(F.lit("bootstrap").alias("feed"), no_gw.alias("gameweek"),
                                 no_mgr.alias("manager_id"),
                                 F.lit(f"{base}/bootstrap-static/").alias("url"))
    weeks = spark.createDataFrame([(g,) for g in gws], "gameweek INT")
    live = weeks.select(F.lit("live").alias("feed"), "gameweek", no_mgr.alias("manager_id"),
                        F.format_string(f"{base}/event/%d/live/", "gameweek").alias("url"))
    fixtures = spark.createDataFrame([(e,) for e in events], "gameweek INT").select(
        F.lit("fixtures").alias("feed"), "gameweek", no_mgr.alias("manager_id"),
        F.format_string(f"{base}/fixtures/?event=%d", "gameweek").alias("url"))
    picks = (tracked_manager_ids(tracked)
             .select(F.col("manager_id").cast("bigint"),
                     F.explode(F.array(*[F.lit(g) for g in gws])).alias("gameweek"))
             .select(F.lit("picks").alias("feed"), "gameweek", "manager_id",
                     F.format_string(f"{base}/entry/%d/event/%d/picks/", "manager_id", "gameweek")
                     .alias("url")))
    return boot.unionByName(live).unionByName(fixtures).unionByName(picks)


_kept = threading.local()


def _connection(parts: urllib.parse.SplitResult, timeout: float) -> http.client.HTTPConnection | None:
    """This thread's connection to a host, made once; None for other schemes and behind a proxy."""
    connections = _kept.__dict__.setdefault("connections", {})
    key = parts.scheme, parts.netloc, timeout
    if key not in connections:
        kind = {"http": http.client.HTTPConnection, "https": http.client.HTTPSConnection}.get(parts.scheme)
        proxied = parts.scheme in urllib.request.getproxies() and not urllib.request.proxy_bypass(parts.netloc)
        connections[key] = kind(parts.netloc, timeout=timeout) if kind and parts.netloc and not proxied else None
    return connections[key]


def _get(connection: http.client.HTTPConnection, path: str) -> tuple[int, bytes]:
    """Status and body; a connection that the host closed since the last request is opened again."""
    reused = connection.sock is not None
    try:
        try:
            if not reused:
                connection.connect()
            connection.request("GET", path, headers=HEADERS)
        except OSError as err:
            raise urllib.error.URLError(err) from err
        reply = connection.getresponse()
        return reply.status, reply.read()
    except (OSError, ValueError, http.client.HTTPException) as err:
        connection.close()
        if reused and not isinstance(getattr(err, "reason", err), TimeoutError):
            return _get(connection, path)
        raise


def http_transport(url: str, timeout: float) -> tuple:
    """GET ``url``: (status, body text, error).  HTTP errors keep their status and body.

    The connection to a host stays open for the next request, so a task does not
    connect again for each URL.  ``urllib`` follows redirects and serves proxies and
    other schemes.
    """
    parts = urllib.parse.urlsplit(url)
    connection = _connection(parts, timeout)
    if connection:
        try:
            status, body = _get(connection, (parts.path or "/") + (f"?{parts.query}" if parts.query else ""))
        except (OSError, ValueError) as err:
            return None, None, f"{type(err).__name__}: {err}"
        if status not in REDIRECTS:
            return status, body.decode("utf-8", "replace"), None
    request = urllib.request.Request(url, headers=HEADERS)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            return getattr(reply, "status", 200) or 200, reply.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp is not None else None
        return err.code, body, None
    except (urllib.error.URLError, OSError, ValueError) as err:
        return None, None, f"{type(err).__name__}: {err}"


def _fetch_batches(transport: Transport, timeout: float, seconds_apart: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at = 0.0
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                if seconds_apart:     # even a sleep of no length costs as much as a name lookup
                    time.sleep(max(0.0, free_at - time.monotonic()))
                    free_at = time.monotonic() + seconds_apart
                fetched = datetime.now(timezone.utc).replace(tzinfo=None)
                status, body, error = transport(rec.url, timeout)
                rows.append((rec.feed, rec.gameweek, rec.manager_id, rec.url, fetched,
                             status, body, error))
            out = pd.DataFrame(rows, columns=["feed", "gameweek", "manager_id", "url",
                                              "fetched_at", "status", "body", "error"])
            out["gameweek"] = out["gameweek"].astype("Int32")
            out["manager_id"] = out["manager_id"].astype("Int64")
            out["status"] = out["status"].astype("Int32")
            yield out
    return run


def fetch(requests: DataFrame, transport: Transport | None = None, tasks: int | None = None,
          timeout: float = 10.0, per_second: float | None = None) -> DataFrame:
    """Fetch every planned URL and return the replies.

    ``tasks`` bounds how many fetches run at once (default: the cluster's
    parallelism), ``per_second`` how many start in a second, over all tasks.
    """
    spark = requests.sparkSession
    tasks = tasks or spark.sparkContext.defaultParallelism
    apart = tasks / per_second if per_second else 0.0
    fetched = (requests.select(*PLAN_COLUMNS).repartition(tasks, "url")
               .mapInPandas(_fetch_batches(transport or http_transport, timeout, apart),
                            "feed STRING, gameweek INT, manager_id BIGINT, url STRING, "
                            "fetched_at TIMESTAMP, status INT, body STRING, error STRING"))
    return fetched.select(F.xxhash64("url", "fetched_at").alias("response_id"), "*")


def http_api(transport: Transport | None = None, tasks: int | None = None, timeout: float = 10.0,
             per_second: float | None = None) -> Api:
    return lambda requests: fetch(requests, transport, tasks, timeout, per_second)


def recorded_api(recorded: DataFrame) -> Api:
    """Answer requests from ``recorded`` (url, replied_at, status, body), one reply a URL at most."""
    replies = recorded.select("url", F.col("replied_at").alias("fetched_at"), F.col("status").cast("int"), "body",
                              F.lit(None).cast("string").alias("error"))
    return lambda requests: requests.select(*PLAN_COLUMNS).join(replies, "url").select(
        *PLAN_COLUMNS, "fetched_at", "status", "body", "error")


def land(replies: DataFrame, folder: str) -> DataFrame:
    """Append replies to the landing tables in ``folder``, where the decoders read them.

    The replies are stored first, with the verdict whether they are usable, so every
    URL is fetched once.  Their ``response_id`` is larger than all that ``folder`` holds:
    of two replies fetched at the same time, the one that landed in a later run is current.
    Unusable replies are also added to ``quarantined_responses``.  Returns what landed,
    with the errors of failed fetches, which land with a null status.
    """
    new_id = F.monotonically_increasing_id() + last_response_id(replies.sparkSession, folder) + 1
    fetched = stored(replies.withColumn("response_id", new_id), "fetched")
    landed = stored(reduce(DataFrame.unionByName, [
        with_reason(fetched.where(F.col("feed") == feed), feed) for feed in FEED_TABLES]), "judged")
    timed = landed.withColumn("ingested_at", F.current_timestamp())
    for feed, table in FEED_TABLES.items():
        keys = {"bootstrap": [], "picks": ["manager_id", "gameweek"]}.get(feed, ["gameweek"])
        arrival = ["ingested_at"] if feed == "picks" else []
        append_rows(timed.where(F.col("feed") == feed).select(
            "response_id", *keys, "url", "fetched_at", *arrival, "status", "body", "usable", "reason"), f"{folder}/{table}.parquet")
    append_rows(landed.where("not usable").select(
        "feed", "response_id", "gameweek", "manager_id", "fetched_at", "status", "usable", "reason",
        F.lit(False).alias("current")), f"{folder}/quarantined_responses")
    return landed


def fetch_in_rounds(requests: DataFrame, api: Api, folder: str, attempts: int = 3, pause: float = 1.0) -> DataFrame:
    """Send ``requests``, and again those without a usable reply, up to ``attempts`` times.

    Each round lands its replies in ``folder`` before the next one starts, which first
    waits for ``pause`` seconds, then twice as long, and so on.  Returns (url, feed,
    gameweek, manager_id, outcome, status) of each request by its last reply:
    ``filled``, ``failed``, or ``unanswered`` with a null status.
    """
    requests = stored(requests.select(*PLAN_COLUMNS), "requests")
    waiting, rounds = requests, []
    for attempt in range(attempts):
        if attempt:
            time.sleep(pause * 2 ** (attempt - 1))
        landed = land(api(waiting), folder)
        rounds.append(landed.select("url", "status", "usable", F.lit(attempt).alias("attempt")))
        waiting = stored(waiting.join(landed.where("usable").select("url"), "url", "left_anti"), "requests")
        if waiting.isEmpty():
            break
    last = reduce(DataFrame.union, rounds).groupBy("url").agg(
        F.max_by(F.struct("status", "usable"), F.struct("usable", "attempt")).alias("last"))
    outcome = (F.when(F.col("last.usable"), "filled").when(F.col("last.status").isNull(), "unanswered").otherwise("failed"))
    return requests.join(last, "url", "left").select(
        "url", "feed", "gameweek", "manager_id", outcome.alias("outcome"), "last.status")
