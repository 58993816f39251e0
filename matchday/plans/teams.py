"""Team and fixture analytics: difficulty, blanks and doubles, results, table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.schemas import look_ahead_columns
from ..operators import decode, schedule
from ..operators.validation import classified_feed
from ..functions.schemas import FIXTURES_SCHEMA
from .season import HORIZON, LAST_GAMEWEEK, OWN_MANAGER_ID


def _sides(fixtures: DataFrame) -> DataFrame:
    """Each match from both sides with goals and the side's own difficulty."""
    home = F.struct(F.col("team_h").alias("team_id"), F.col("team_a").alias("opponent_id"),
                    F.lit(True).alias("home"),
                    F.col("team_h_score").alias("goals_for"), F.col("team_a_score").alias("goals_against"),
                    F.col("team_h_difficulty").alias("difficulty"))
    away = F.struct(F.col("team_a").alias("team_id"), F.col("team_h").alias("opponent_id"),
                    F.lit(False).alias("home"),
                    F.col("team_a_score").alias("goals_for"), F.col("team_h_score").alias("goals_against"),
                    F.col("team_a_difficulty").alias("difficulty"))
    keep = [c for c in ("event", "fixture_pos", "fixture_id", "kickoff_time", "finished")
            if c in fixtures.columns]
    return fixtures.select(*keep, F.inline(F.array(home, away)))


def _team_weeks(teams: DataFrame, last_gameweek: int) -> DataFrame:
    """Every team in every gameweek (teams x gameweeks, bounded by the calendar)."""
    return teams.select("team_id", F.explode(F.sequence(F.lit(1), F.lit(last_gameweek)))
                        .alias("gameweek"))


def difficulty_next(fixtures: DataFrame, teams: DataFrame, horizon: int = HORIZON,
                    last_gameweek: int = LAST_GAMEWEEK) -> DataFrame:
    sides = _sides(fixtures).where(F.col("event") <= last_gameweek)
    ahead = (sides.select("event", "team_id", "difficulty",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
             .withColumn("gameweek", (F.col("event") - F.col("k")).cast("int"))
             .where(F.col("gameweek") >= 1)
             .groupBy("gameweek", "team_id")
             .agg(F.count(F.lit(1)).cast("int").alias("n_matches"),
                  F.sum("difficulty").cast("bigint").alias("difficulty")))
    return (_team_weeks(teams, last_gameweek).join(ahead, ["gameweek", "team_id"], "left")
            .select("gameweek", "team_id",
                    F.coalesce("n_matches", F.lit(0)).cast("int").alias("n_matches"),
                    F.coalesce("difficulty", F.lit(0)).cast("bigint").alias("difficulty")))


def fixture_difficulty_next5(spark: SparkSession, data_dir: str) -> DataFrame:
    return difficulty_next(decode.fixtures_feed(spark, data_dir),
                           decode.bootstrap_teams(spark, data_dir))


def double_blank_gameweeks(spark: SparkSession, data_dir: str,
                           last_gameweek: int = LAST_GAMEWEEK) -> DataFrame:
    sides = _sides(decode.fixtures_feed(spark, data_dir))
    counts = sides.groupBy(F.col("event").alias("gameweek"), "team_id").agg(
        F.count(F.lit(1)).cast("int").alias("n"))
    grid = _team_weeks(decode.bootstrap_teams(spark, data_dir), last_gameweek)
    rows = (grid.join(counts, ["gameweek", "team_id"], "left")
            .withColumn("n_matches", F.coalesce("n", F.lit(0)).cast("int"))
            .where(F.col("n_matches") != 1))
    return rows.select(F.col("gameweek").alias("event"), "team_id", "n_matches",
                       F.when(F.col("n_matches") == 0, "blank").otherwise("double").alias("kind"))


def finished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished matches of the current lists, each fixture once (from the latest list)."""
    rows = decode.fixtures_feed(spark, data_dir)
    latest = (rows.groupBy("fixture_id")
              .agg(F.max_by(F.struct(*[c for c in rows.columns if c != "fixture_id"]),
                            F.struct("fetched_at", "response_id")).alias("f"))
              .select("fixture_id", "f.*"))
    return latest.where(F.col("finished") & F.col("team_h_score").isNotNull()
                        & F.col("team_a_score").isNotNull())


def _results(sides: DataFrame) -> DataFrame:
    return sides.select(
        "*",
        (F.col("goals_for") > F.col("goals_against")).cast("int").alias("win"),
        (F.col("goals_for") == F.col("goals_against")).cast("int").alias("draw"),
        (F.col("goals_for") < F.col("goals_against")).cast("int").alias("loss"))


def team_gameweek_results(spark: SparkSession, data_dir: str) -> DataFrame:
    sides = _results(_sides(finished_matches(spark, data_dir)))
    return (sides.groupBy("event", "team_id")
            .agg(F.count(F.lit(1)).cast("int").alias("matches"),
                 F.sum("goals_for").cast("int").alias("goals_for"),
                 F.sum("goals_against").cast("int").alias("goals_against"),
                 F.sum("win").cast("int").alias("wins"),
                 F.sum("draw").cast("int").alias("draws"),
                 F.sum("loss").cast("int").alias("losses"),
                 (F.sum("win") * 3 + F.sum("draw")).cast("int").alias("points")))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    teams = decode.bootstrap_teams(spark, data_dir).select("team_id", "team_name")
    sides = _results(_sides(finished_matches(spark, data_dir)))
    totals = (sides.groupBy("team_id")
              .agg(F.count(F.lit(1)).alias("played"), F.sum("win").alias("won"),
                   F.sum("draw").alias("drawn"), F.sum("loss").alias("lost"),
                   F.sum("goals_for").alias("goals_for"),
                   F.sum("goals_against").alias("goals_against")))
    metrics = ["played", "won", "drawn", "lost", "goals_for", "goals_against"]
    table = teams.join(totals, "team_id", "left").select(
        "team_id", "team_name", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in metrics])
    table = (table.withColumn("goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int"))
             .withColumn("points", (F.col("won") * 3 + F.col("drawn")).cast("int")))
    w = Window.orderBy(F.col("points").desc(), F.col("goal_difference").desc(),
                       F.col("goals_for").desc(), "team_id")
    return table.select("team_id", "team_name", *metrics, "goal_difference", "points",
                        F.row_number().over(w).cast("int").alias("table_position"))


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches that moved between gameweeks across successive fixture fetches."""
    usable = (classified_feed(spark, data_dir, "fixtures").where("usable")
              .select("response_id", "gameweek", "fetched_at", "body").dropDuplicates(["response_id"]))
    listings = usable.select("response_id", "fetched_at", F.col("gameweek").alias("event"),
                             F.explode(F.from_json("body", FIXTURES_SCHEMA)).alias("f"))
    w = Window.partitionBy("fixture_id").orderBy("fetched_at", "response_id")
    rows = listings.select(F.col("f.id").alias("fixture_id"), "event", "fetched_at", "response_id")
    moved = rows.select("fixture_id", F.lag("event").over(w).alias("old_event"),
                        F.col("event").alias("new_event"), F.col("fetched_at").alias("seen_at"))
    return moved.where(F.col("old_event").isNotNull() & (F.col("old_event") != F.col("new_event")))


def team_form(spark: SparkSession, data_dir: str, last: int = 5) -> DataFrame:
    teams = decode.bootstrap_teams(spark, data_dir).select("team_id")
    sides = _results(_sides(finished_matches(spark, data_dir)))
    w = Window.partitionBy("team_id").orderBy(F.col("kickoff_time").desc(), F.col("fixture_id").desc())
    recent = sides.withColumn("n", F.row_number().over(w)).where(F.col("n") <= last)
    totals = (recent.groupBy("team_id")
              .agg(F.count(F.lit(1)).alias("matches"),
                   (F.sum("win") * 3 + F.sum("draw")).alias("points"),
                   F.sum("goals_for").alias("goals_for"),
                   F.sum("goals_against").alias("goals_against")))
    return teams.join(totals, "team_id", "left").select(
        "team_id", *[F.coalesce(c, F.lit(0)).cast("int").alias(c)
                     for c in ("matches", "points", "goals_for", "goals_against")])


def squad_fixture_outlook(spark: SparkSession, data_dir: str, gameweek: int = 30) -> DataFrame:
    picks = decode.squad_picks(spark, data_dir, manager_id=OWN_MANAGER_ID, gameweeks=[gameweek])
    current = decode.current_bootstrap(spark, data_dir)
    info = decode.player_info_from(current).select("id", "team_id")
    teams = decode.snapshot_teams(current).drop("response_id")
    fixtures = decode.fixtures_feed(spark, data_dir)
    wide = schedule.upcoming(fixtures, teams).where(F.col("gameweek") == gameweek)
    difficulty = difficulty_next(fixtures, teams).where(F.col("gameweek") == gameweek)
    return (picks.join(F.broadcast(info), "id", "left")
            .join(F.broadcast(wide.drop("gameweek")), "team_id", "left")
            .join(F.broadcast(difficulty.select("team_id", "difficulty")), "team_id", "left")
            .select(F.col("id").alias("player_id"), "my_team_position", "team_id",
                    *look_ahead_columns(), "difficulty"))
