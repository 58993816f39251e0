"""The gameweek summary: one row per player per played gameweek.

Statistics rows are the fact side and are never shuffled: every other input
is bounded by a fixed number of replies (the player dimension and team names
by one bootstrap reply, the squad by one manager's 15 picks per gameweek, the
look-ahead table by gameweeks x teams), so each join broadcasts that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.schemas import PLAYER_COLUMNS, SQUAD_COLUMNS, look_ahead_columns


def stats_columns(stats: DataFrame) -> list[str]:
    """The statistics columns of a live_stats frame, in order."""
    return [c for c in stats.columns if c not in ("id", "gameweek")]


def with_players(stats: DataFrame, info: DataFrame) -> DataFrame:
    """Statistics rows with player fields; unknown players keep their row with nulls."""
    joined = stats.join(F.broadcast(info.select("id", *PLAYER_COLUMNS)), "id", "left")
    return joined.select("id", "gameweek", *stats_columns(stats), *PLAYER_COLUMNS)


def with_squad(rows: DataFrame, picks: DataFrame) -> DataFrame:
    """Mark rows with one manager's pick of that player and gameweek (null if unpicked)."""
    squad = F.broadcast(picks.select("gameweek", "id", *SQUAD_COLUMNS))
    ordered = rows.columns
    return rows.join(squad, ["gameweek", "id"], "left").select(*ordered, *SQUAD_COLUMNS)


def with_upcoming(rows: DataFrame, wide: DataFrame, horizon: int = 5) -> DataFrame:
    """Add the team's opponents of the next ``horizon`` gameweeks."""
    slots = look_ahead_columns(horizon)
    ordered = rows.columns
    joined = rows.join(F.broadcast(wide.select("gameweek", "team_id", *slots)),
                       ["gameweek", "team_id"], "left")
    return joined.select(*ordered, *slots)


def summary_of(stats: DataFrame, info: DataFrame, own_picks: DataFrame,
               wide: DataFrame, horizon: int = 5) -> DataFrame:
    """Assemble the summary from its four inputs."""
    rows = with_players(stats, info)
    rows = with_squad(rows, own_picks)
    return with_upcoming(rows, wide, horizon)
