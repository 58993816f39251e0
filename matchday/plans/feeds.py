"""Jobs over the landed replies: validation, decoding and the schedule.

Every function takes the folder holding the landing tables and returns the
job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.schemas import SQUAD_COLUMNS
from ..operators import decode, schedule, summary as summary_ops
from ..operators.validation import store_validated
from ..session import fresh_dir
from ..sources import landing, storage
from .season import HORIZON, LAST_GAMEWEEK, OWN_MANAGER_ID, read_summary, run_summary


def landing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store landing tables that hold each reply once, and return them with the copies loaded."""
    return landing.write_dedup_tables(spark, data_dir, fresh_dir(spark, "landing_dedup"))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every distinct reply with its verdict, usable or quarantined, and return the verdicts."""
    return store_validated(spark, data_dir, fresh_dir(spark, "validated"))


def bootstrap_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.bootstrap_players(spark, data_dir)


def bootstrap_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.bootstrap_teams(spark, data_dir)


def gameweek_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.gameweek_calendar(spark, data_dir)


def live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.live_stats(spark, data_dir)


def fixtures_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.fixtures_feed(spark, data_dir).select(*decode.FIXTURE_COLUMNS)


def squad_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.squad_picks(spark, data_dir)


def fixtures_mirrored(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.mirror(decode.fixtures_feed(spark, data_dir))


def opponents_by_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    teams = decode.bootstrap_teams(spark, data_dir)
    return schedule.opponents(schedule.mirror(decode.fixtures_feed(spark, data_dir)), teams)


def fixtures_look_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.look_ahead(opponents_by_gameweek(spark, data_dir))


def upcoming_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.widen(fixtures_look_ahead(spark, data_dir))


def player_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player dimension, stored as a snapshot and read back."""
    path = fresh_dir(spark, "player_info")
    storage.write_snapshot(decode.player_info(spark, data_dir), path)
    return spark.read.parquet(path)


def stats_with_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_ops.with_players(decode.live_stats(spark, data_dir),
                                    decode.player_info(spark, data_dir))


def stats_with_squad(spark: SparkSession, data_dir: str,
                     manager_id: int = OWN_MANAGER_ID) -> DataFrame:
    stats = decode.live_stats(spark, data_dir).select("id", "gameweek", "total_points")
    own = decode.squad_picks(spark, data_dir, manager_id=manager_id)
    return summary_ops.with_squad(stats, own).select(
        "id", "gameweek", "total_points", *SQUAD_COLUMNS)


def gw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gameweek summary of every played gameweek for the own manager.

    Runs the stored job (season 2026, gameweeks 1-38, horizon 5): one
    partition per played gameweek in a fresh storage root, then returns what
    was stored.
    """
    root = fresh_dir(spark, "gw_summary")
    run_summary(spark, data_dir, root, 2026, manager_id=OWN_MANAGER_ID,
                gameweeks=list(range(1, LAST_GAMEWEEK + 1)), horizon=HORIZON)
    return read_summary(spark, root, 2026)
