"""Jobs over managers' squads: scores, ranks, ownership and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.schemas import look_ahead_columns
from ..operators import decode, ownership, schedule, scoring
from ..operators.validation import classified_feed
from ..session import fresh_dir
from ..sources import landing
from ..sources.storage import unsorted_partitions
from .season import OWN_MANAGER_ID

# Statistics the squad jobs read; declared, so no key discovery pass is needed.
POINT_STATS = [("minutes", "BIGINT"), ("goals_scored", "BIGINT"), ("bonus", "BIGINT"),
               ("total_points", "BIGINT")]
SCORED_GAMEWEEKS = list(range(1, 31))


def live_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(gameweek, id, minutes, goals_scored, bonus, total_points) of the current live replies."""
    return decode.live_stats(spark, data_dir, schema=POINT_STATS)


def _points(spark, data_dir):
    return scoring.manager_gameweek_points(decode.current_squads(spark, data_dir),
                                           live_points(spark, data_dir))


def _scored_picks(spark, data_dir):
    squads = decode.current_squads(spark, data_dir)
    return scoring.scored_picks(squads, live_points(spark, data_dir))


def manager_gameweek_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def manager_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.season_totals(_points(spark, data_dir))


def overall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.overall_rank(_points(spark, data_dir), last_gameweek=max(SCORED_GAMEWEEKS))


def tracked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked managers still followed, with the squad name of their latest row."""
    tracked = landing.read_table(spark, data_dir, "tracked_managers")
    members = (tracked.where(F.col("removed_at").isNull())
               .select("manager_id").distinct())
    names = (tracked.groupBy("manager_id")
             .agg(F.max_by("entry_name", "added_at").alias("entry_name")))
    return members.join(names, "manager_id", "left")


def mini_league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked managers as one league: cumulative points and rank after each gameweek."""
    members = tracked_members(spark, data_dir)
    last = max(SCORED_GAMEWEEKS)
    grid = members.select("*", F.explode(F.sequence(F.lit(1), F.lit(last))).alias("gameweek"))
    points = _points(spark, data_dir).select("manager_id", "gameweek", "net_points")
    w = (Window.partitionBy("manager_id").orderBy("gameweek")
         .rowsBetween(Window.unboundedPreceding, 0))
    standing = (grid.join(points, ["manager_id", "gameweek"], "left")
                .withColumn("cumulative_points",
                            F.sum(F.coalesce(F.col("net_points"), F.lit(0))).over(w).cast("bigint")))
    ranked = scoring.rank_by_histogram(standing, ["gameweek"], "cumulative_points", "league_rank")
    return ranked.select("manager_id", "gameweek", "entry_name", "cumulative_points", "league_rank")


def captain_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.captain_outcome(_scored_picks(spark, data_dir))


def bench_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.bench_points(_scored_picks(spark, data_dir))


def chip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.chip_usage(decode.current_squads(spark, data_dir))


def squad_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.squad_value_trend(decode.current_squads(spark, data_dir))


def my_team_vs_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.versus_field(_points(spark, data_dir), OWN_MANAGER_ID)


def transfer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.transfer_activity(decode.current_squads(spark, data_dir))


def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership.player_ownership(decode.current_lineups(spark, data_dir))


def effective_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership.effective_ownership(decode.squad_picks(spark, data_dir))


def captain_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership.captain_choices(decode.squad_picks(spark, data_dir))


def squad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership.squad_changes(decode.squad_picks(spark, data_dir))


def transfer_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each manager's transfers paid off over five gameweeks."""
    return ownership.transfer_payoff(decode.current_squads(spark, data_dir), live_points(spark, data_dir))


def transfer_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership.transfer_trends(squad_changes(spark, data_dir))


def differential_picks(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Own picks owned by fewer than ``threshold`` percent of squads, with their points."""
    lineups = decode.current_lineups(spark, data_dir)
    owned = ownership.player_ownership(lineups).select("gameweek", "player_id", "ownership_pct")
    own = decode.squad_picks(spark, data_dir, OWN_MANAGER_ID).select("gameweek", F.col("id").alias("player_id"))
    points = live_points(spark, data_dir).select("gameweek", F.col("id").alias("player_id"),
                                                 "total_points")
    return (own.join(owned, ["gameweek", "player_id"])
            .where(F.col("ownership_pct") < threshold)
            .join(F.broadcast(points), ["gameweek", "player_id"], "left")
            .select("gameweek", "player_id", "ownership_pct", "total_points"))


def squad_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership.squad_overlap(decode.squad_picks(spark, data_dir), OWN_MANAGER_ID)


def player_pair_coownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership.top_pairs(decode.current_lineups(spark, data_dir))


def ownership_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = ownership.manager_regions(landing.read_table(spark, data_dir, "tracked_managers"))
    return ownership.top_by_region(decode.squad_picks(spark, data_dir), regions)


def own_manager_poll_history(spark: SparkSession, data_dir: str,
                             manager_id: int = OWN_MANAGER_ID) -> DataFrame:
    """How often one manager's squad was polled per gameweek and whether polls disagreed.

    Reply texts are compared by SHA-256 digest, so only digests are shuffled.
    """
    rows = classified_feed(spark, data_dir, "picks", where=F.col("manager_id") == manager_id)
    failed = F.col("status").isNull() | (F.col("status") != 200) | F.col("reason").isin("not_json")
    return (rows.groupBy("gameweek")
            .agg(F.count_distinct("response_id").alias("polls"),
                 F.count_distinct(F.when(failed, F.col("response_id"))).alias("failed"),
                 F.count_distinct(F.when(F.col("usable"), F.sha2("body", 256)))
                 .alias("distinct_bodies"),
                 F.min("fetched_at").alias("first_poll"),
                 F.max("fetched_at").alias("last_poll")))


def squad_summary_rows(spark: SparkSession, data_dir: str,
                       gameweeks: list[int] | None = None) -> DataFrame:
    """Every non-void current squad's picks with points, player fields and upcoming opponents."""
    gws = SCORED_GAMEWEEKS if gameweeks is None else gameweeks
    picks = decode.squad_picks(spark, data_dir, gameweeks=gws)
    points = live_points(spark, data_dir).select("gameweek", "id", "total_points", "minutes")
    current_boot = decode.current_bootstrap(spark, data_dir)
    info = decode.player_info_from(current_boot).select("id", "full_name", "team_id", "team_name")
    teams = decode.snapshot_teams(current_boot).drop("response_id")
    events = schedule.needed_events(gws)
    wide = schedule.upcoming(decode.fixtures_feed(spark, data_dir, True, events), teams)
    rows = (picks.join(F.broadcast(points), ["gameweek", "id"], "left")
            .join(F.broadcast(info), "id", "left")
            .join(F.broadcast(wide), ["gameweek", "team_id"], "left"))
    return rows.select("manager_id", "gameweek", F.col("id").alias("player_id"),
                       "my_team_position", "multiplier", "is_captain", "is_vice_captain",
                       "total_points", "minutes", "full_name", "team_id", "team_name",
                       *look_ahead_columns())


def squad_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad summary stored partitioned by gameweek and read back."""
    path = fresh_dir(spark, "squad_summary")
    with unsorted_partitions(spark):
        squad_summary_rows(spark, data_dir).write.mode("overwrite").partitionBy("gameweek").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("manager_id", "gameweek", *[c for c in stored.columns
                                                      if c not in ("manager_id", "gameweek")])


def gameweek_score_distribution(spark: SparkSession, data_dir: str, bucket: int = 10) -> DataFrame:
    """Managers per band of net points in each gameweek, with the running share.

    Bands are ``bucket`` points wide (band_start inclusive); ``cumulative_pct``
    is the share of the gameweek's managers scoring in this band or below.
    The histogram is a combining aggregation, so it stays small at any
    number of managers.
    """
    points = _points(spark, data_dir)
    band = (F.floor(F.col("net_points") / bucket) * bucket).cast("bigint")
    hist = points.groupBy("gameweek", band.alias("band_start")).agg(F.count(F.lit(1)).alias("managers"))
    w = Window.partitionBy("gameweek").orderBy("band_start")
    total = Window.partitionBy("gameweek")
    return hist.select(
        "gameweek", "band_start", "managers",
        (F.lit(100.0) * F.sum("managers").over(w.rowsBetween(Window.unboundedPreceding, 0))
         / F.sum("managers").over(total)).alias("cumulative_pct"))
