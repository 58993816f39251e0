"""Upcoming opponents per gameweek and team.

A gameweek ``g`` looks at the fixture lists of ``g+1 .. g+horizon`` (never
its own and never past the last gameweek).  A team's opponents in one event
are named in list order and joined with ', ', repeats kept; a team without a
match in an event leaves that slot null rather than shifting later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST_GAMEWEEK = 38
HORIZON = 5


def mirror(fixtures: DataFrame) -> DataFrame:
    """Each match from both sides: (event, fixture_pos, team_id, opponent_id)."""
    sides = F.array(
        F.struct(F.col("team_h").alias("team_id"), F.col("team_a").alias("opponent_id")),
        F.struct(F.col("team_a").alias("team_id"), F.col("team_h").alias("opponent_id")))
    return fixtures.select("event", "fixture_pos", F.inline(sides))


def opponents(mirrored: DataFrame, teams: DataFrame) -> DataFrame:
    """Per (event, team_id): opponent names in list order and the match count.

    An opponent id that is not a team fails the job, naming the id.  The
    team side comes from one bootstrap reply, so it is broadcast.
    """
    names = F.broadcast(teams.select(F.col("team_id").alias("opponent_id"),
                                     F.col("team_name").alias("opponent_name"),
                                     F.lit(True).alias("known")))
    named = mirrored.join(names, "opponent_id", "left").withColumn(
        "opponent_name",
        F.when(F.col("known").isNull(),
               F.raise_error(F.concat(F.lit("fixture opponent is not a known team: "),
                                      F.coalesce(F.col("opponent_id").cast("string"), F.lit("null")),
                                      F.lit(" (event "), F.col("event").cast("string"), F.lit(")"))))
        .otherwise(F.col("opponent_name")))
    ordered = F.array_sort(F.collect_list(F.struct("fixture_pos", "opponent_name")))
    return (named.groupBy("event", "team_id")
            .agg(F.array_join(F.transform(ordered, lambda x: x.opponent_name), ", ").alias("opponents"),
                 F.count(F.lit(1)).cast("int").alias("n_matches")))


def look_ahead(opponents_by_event: DataFrame, horizon: int = HORIZON,
               last_gameweek: int = LAST_GAMEWEEK) -> DataFrame:
    """One row per (gameweek, team_id, gw_to_play) with the opponents of event gameweek+gw_to_play."""
    offsets = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("gw_to_play")
    rows = (opponents_by_event.where(F.col("event") <= last_gameweek)
            .select("event", "team_id", "opponents", offsets))
    return (rows.withColumn("gameweek", (F.col("event") - F.col("gw_to_play")).cast("int"))
            .where(F.col("gameweek") >= 1)
            .select("gameweek", "team_id", F.col("gw_to_play").cast("int").alias("gw_to_play"),
                    F.col("opponents").alias("team_to_play")))


def widen(looked_ahead: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Spread offsets into team_to_play_1 .. team_to_play_{horizon} per (gameweek, team_id)."""
    slots = [F.max(F.when(F.col("gw_to_play") == k, F.col("team_to_play"))).alias(f"team_to_play_{k}")
             for k in range(1, horizon + 1)]
    return looked_ahead.groupBy("gameweek", "team_id").agg(*slots)


def upcoming(fixtures: DataFrame, teams: DataFrame, horizon: int = HORIZON,
             last_gameweek: int = LAST_GAMEWEEK) -> DataFrame:
    """Fixture rows and team names to one wide row per (gameweek, team_id)."""
    return widen(look_ahead(opponents(mirror(fixtures), teams), horizon, last_gameweek), horizon)


def needed_events(gameweeks: list[int], horizon: int = HORIZON,
                  last_gameweek: int = LAST_GAMEWEEK) -> list[int]:
    """Events whose fixture lists the given gameweeks look at."""
    return sorted({g + k for g in gameweeks for k in range(1, horizon + 1) if g + k <= last_gameweek})
