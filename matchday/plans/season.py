"""The weekly chain: player dimension, gameweek summary, backfill, publish.

``summary`` computes the summary of any set of gameweeks as one plan;
``run_summary`` also stores it, one partition per gameweek.  ``backfill``,
``resume_summary``, ``publish_season`` and ``refresh_season`` are the
operational entry points built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.schemas import fixed_summary_columns
from ..operators import decode, schedule, summary as summary_ops
from ..operators.validation import store_validated
from ..session import shared_dir, stored
from ..sources import fetch, storage

LAST_GAMEWEEK = 38
HORIZON = 5
# The manager whose squad the summary follows, unless another is given.
OWN_MANAGER_ID = 27182


def summary(spark: SparkSession, data_dir: str, manager_id: int = OWN_MANAGER_ID,
            gameweeks: list[int] | None = None, horizon: int = HORIZON,
            last_gameweek: int = LAST_GAMEWEEK,
            stats_schema: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per player per played gameweek among ``gameweeks``.

    Statistics come from each gameweek's current live reply, player fields
    from the current bootstrap (today's team, also for old gameweeks), the
    squad from ``manager_id``'s current picks, and ``team_to_play_k`` from
    the current fixture list of event gameweek+k (k <= horizon, event <=
    ``last_gameweek``).  A needed live, fixtures or bootstrap request whose
    replies are all unusable fails the job; so do picks of a played gameweek
    that were only ever answered by error pages, a fixture opponent that
    is not a known team, a malformed metric, and a statistics key named like
    a fixed column.
    """
    gws = sorted(set(int(g) for g in (range(1, last_gameweek + 1) if gameweeks is None else gameweeks)))
    # One reply, read by three branches of the plan: checkpointed once.
    shared_dir(spark)
    current_boot = decode.current_bootstrap(spark, data_dir).checkpoint(eager=True)
    info = decode.player_info_from(current_boot)
    teams = decode.snapshot_teams(current_boot).drop("response_id")
    stats = decode.live_stats(spark, data_dir, schema=stats_schema,
                              reserved=fixed_summary_columns(horizon), gameweeks=gws)
    stats = decode.fail_on_picks_outage(spark, data_dir, manager_id, stats)
    own = decode.squad_picks(spark, data_dir, manager_id=manager_id, gameweeks=gws)
    events = schedule.needed_events(gws, horizon, last_gameweek)
    fixtures = decode.fixtures_feed(spark, data_dir, fail_without_usable=True, events=events)
    wide = schedule.upcoming(fixtures, teams, horizon, last_gameweek)
    return summary_ops.summary_of(stats, info, own, wide, horizon)


def summary_path(root: str, season: str | int) -> str:
    return storage.dataset_path(root, season, "gw_summary")


def write_player_info(spark: SparkSession, data_dir: str, root: str, season: str | int) -> str:
    """Overwrite the stored player dimension snapshot whole."""
    path = storage.dataset_path(root, season, "player_info")
    storage.write_snapshot(decode.player_info(spark, data_dir), path)
    return path


def run_summary(spark: SparkSession, data_dir: str, root: str, season: str | int,
                manager_id: int = OWN_MANAGER_ID, gameweeks: list[int] | None = None,
                horizon: int = HORIZON) -> list[int]:
    """Compute the summary of ``gameweeks`` and store one partition per played gameweek.

    Only the partitions written are replaced; unplayed gameweeks keep what
    is stored.  Returns the selected gameweeks present in storage afterwards.
    """
    return store_summary(spark, data_dir, root, season, manager_id, gameweeks, horizon)[1]


def store_summary(spark: SparkSession, data_dir: str, root: str, season: str | int,
                  manager_id: int = OWN_MANAGER_ID, gameweeks: list[int] | None = None,
                  horizon: int = HORIZON) -> tuple[list[int], list[int]]:
    """``run_summary``, returning also the gameweeks that were written.

    The replies that each gameweek was made from are noted by their fingerprint, taken
    before they are read: replies that land in between make the gameweek stale.
    """
    gws = sorted(set(int(g) for g in (range(1, LAST_GAMEWEEK + 1) if gameweeks is None else gameweeks)))
    if not gws:
        return [], []
    path = summary_path(root, season)
    prints = decode.source_fingerprints(spark, data_dir, manager_id, gws, horizon, LAST_GAMEWEEK)
    done = storage.write_gameweeks(summary(spark, data_dir, manager_id, gws, horizon), path, gws)
    storage.log_sources(spark, path, prints)
    return done


def refresh_stale(spark: SparkSession, data_dir: str, root: str, season: str | int,
                  manager_id: int = OWN_MANAGER_ID, gameweeks: list[int] | None = None,
                  horizon: int = HORIZON) -> list[int]:
    """Recompute the stored gameweeks whose source replies have changed, and only those.

    Returns the gameweeks written.  A stale gameweek whose live list is now empty keeps
    its stored rows.  With the same replies, another run writes nothing.
    """
    gws = list(range(1, LAST_GAMEWEEK + 1)) if gameweeks is None else sorted(set(gameweeks))
    known = storage.logged_sources(spark, summary_path(root, season))
    current = decode.source_fingerprints(spark, data_dir, manager_id, gws, horizon, LAST_GAMEWEEK)
    stale = [g for g, fingerprint in sorted(current.items()) if known.get(g) != fingerprint]
    return store_summary(spark, data_dir, root, season, manager_id, stale, horizon)[0]


def read_summary(spark: SparkSession, root: str, season: str | int,
                 gameweek: int | None = None) -> DataFrame:
    """The stored summary (or one gameweek of it) in summary column order."""
    path = summary_path(root, season)
    rows = storage.read_dataset(spark, path, gameweek)
    return rows.select(*ordered_summary_columns(rows.columns))


def backfill(spark: SparkSession, data_dir: str, root: str, season: str | int,
             gameweeks: list[int], manager_id: int = OWN_MANAGER_ID,
             horizon: int = HORIZON) -> DataFrame:
    """Recompute ``gameweeks`` and replace only their stored partitions.

    Returns the whole stored dataset afterwards.  Rerunning gives the same
    dataset.
    """
    run_summary(spark, data_dir, root, season, manager_id, gameweeks, horizon)
    return read_summary(spark, root, season)


def resume_summary(spark: SparkSession, data_dir: str, root: str, season: str | int,
                   gameweeks: list[int], manager_id: int = OWN_MANAGER_ID,
                   horizon: int = HORIZON) -> list[int]:
    """Finish a summary run that stopped part way.

    A partition counts as finished if its last logged write finished and all
    the rows it left are still there.
    Every selected gameweek not finished is recomputed, which replaces any
    partial partition; finished ones are not touched.  Returns the gameweeks
    recomputed (empty when nothing was left to do).
    """
    path = summary_path(root, season)
    done = set(storage.committed_gameweeks(spark, path))
    todo = [g for g in sorted(set(int(x) for x in gameweeks)) if g not in done]
    if todo:
        run_summary(spark, data_dir, root, season, manager_id, todo, horizon)
    return todo


def season_table_name(season: str | int) -> str:
    return f"{season}_gw_summary"


def ordered_summary_columns(columns: list[str], horizon: int = HORIZON) -> list[str]:
    """Summary column order: keys, statistics as they come, then the fixed columns."""
    fixed = fixed_summary_columns(horizon)
    return ["id", "gameweek", *[c for c in columns if c not in fixed],
            *[c for c in fixed if c not in ("id", "gameweek") and c in columns]]


def publish_season(spark: SparkSession, root: str, season: str | int,
                   table: str | None = None, location: str | None = None) -> DataFrame:
    """Truncate and load the season table from every stored gameweek partition.

    Partitions are merged by column name; a column missing in a partition is
    null there.  Returns the table.
    """
    path = summary_path(root, season)
    merged = storage.read_dataset(spark, path)
    ordered = merged.select(*ordered_summary_columns(merged.columns))
    name = table or season_table_name(season)
    storage.publish_table(ordered, name, location)
    return season_table(spark, name)


def season_table(spark: SparkSession, name: str) -> DataFrame:
    """A published season table with the key columns first."""
    table = spark.table(storage.quoted(name))
    return table.select("id", "gameweek", *[c for c in table.columns if c not in ("id", "gameweek")])


def merge_into_season(spark: SparkSession, rows: DataFrame, gameweeks: list[int],
                      season: str | int, table: str | None = None) -> DataFrame:
    """Merge recomputed gameweeks into the season table by (gameweek, id)."""
    name = table or season_table_name(season)
    storage.replace_table_gameweeks(spark, rows, name, gameweeks)
    return season_table(spark, name)


def validated_path(root: str, season: str | int) -> str:
    """The season's own landing tables, whose replies have a verdict."""
    return storage.dataset_path(root, season, "validated_responses")


def refresh_season(spark: SparkSession, data_dir: str, root: str, season: str | int,
                   manager_id: int = OWN_MANAGER_ID, gameweeks: list[int] | None = None,
                   horizon: int = HORIZON, table: str | None = None,
                   table_location: str | None = None) -> DataFrame:
    """The whole weekly chain, from landed replies to the published season table.

    Stores every reply with its verdict and decodes from there, overwrites the player
    dimension, writes one summary partition per played gameweek and publishes the
    season table.  Any failing step fails the run.
    """
    validated = validated_path(root, season)
    store_validated(spark, data_dir, validated)
    write_player_info(spark, validated, root, season)
    run_summary(spark, validated, root, season, manager_id, gameweeks, horizon)
    return publish_season(spark, root, season, table, table_location)


def update_season(tracked: DataFrame, api: fetch.Api, root: str, season: str | int, gameweeks: list[int],
                  manager_id: int = OWN_MANAGER_ID, horizon: int = HORIZON, table: str | None = None,
                  table_location: str | None = None, attempts: int = 3, pause: float = 1.0,
                  base_url: str = fetch.DEFAULT_BASE_URL) -> DataFrame:
    """One week's update of a stored season, from the API to the published table.

    Fetches what ``gameweeks`` need and lands the replies beside the season's earlier
    ones.  From all of them it renews the player dimension and the partitions of
    ``gameweeks``, then publishes the table.  A request that fails leaves its earlier
    reply current, a gameweek without play keeps what is stored, and other gameweeks
    are not touched.  With the same replies, another run gives the same table.
    """
    spark = tracked.sparkSession
    landed = validated_path(root, season)
    plan = fetch.request_plan(spark, tracked, gameweeks, horizon, base_url, LAST_GAMEWEEK)
    fetch.fetch_in_rounds(plan, api, landed, attempts, pause)
    write_player_info(spark, landed, root, season)
    run_summary(spark, landed, root, season, manager_id, gameweeks, horizon)
    return publish_season(spark, root, season, table, table_location)


def publish_changes(spark: SparkSession, root: str, season: str | int, table: str | None = None,
                    location: str | None = None) -> DataFrame:
    """Publish the season table and return which rows and columns that changed; see ``storage.row_changes``.

    The rows before are stored first.  If the load fails, the old table stays.
    """
    before = stored(season_table(spark, table or season_table_name(season)), "published")
    return storage.row_changes(before, publish_season(spark, root, season, table, location), ["gameweek", "id"])
