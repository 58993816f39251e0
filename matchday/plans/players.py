"""Player analytics: season totals, form, value, team spells and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.schemas import LIVE_SCHEMA, look_ahead_columns
from ..operators import decode, schedule
from ..operators.validation import classified_feed, latest_per_key
from .season import LAST_GAMEWEEK, OWN_MANAGER_ID

# Statistics the player jobs read, declared so no key discovery is needed.
PLAYER_STATS = [("minutes", "BIGINT"), ("goals_scored", "BIGINT"), ("assists", "BIGINT"),
                ("bonus", "BIGINT"), ("expected_goals", "STRING"), ("total_points", "BIGINT")]


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.live_stats(spark, data_dir, schema=PLAYER_STATS)


def season_stats_of(stats: DataFrame, info: DataFrame) -> DataFrame:
    totals = (stats.groupBy("id")
              .agg(F.sum("total_points").cast("bigint").alias("total_points"),
                   F.sum("minutes").cast("bigint").alias("minutes"),
                   F.sum("goals_scored").cast("bigint").alias("goals_scored"),
                   F.sum("assists").cast("bigint").alias("assists"),
                   F.sum("bonus").cast("bigint").alias("bonus"),
                   F.sum("expected_goals").alias("expected_goals"),
                   F.count_if(F.col("minutes") > 0).cast("int").alias("appearances")))
    return totals.join(F.broadcast(info.select("id", "full_name", "team_name", "position")),
                       "id", "left")


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_stats_of(player_stats(spark, data_dir), decode.player_info(spark, data_dir))


def form_of(stats: DataFrame, window: int = 5) -> DataFrame:
    """Mean points over the player's rows in gameweeks g-window+1 .. g."""
    w = Window.partitionBy("id").orderBy("gameweek").rangeBetween(-(window - 1), 0)
    return stats.select(
        "id", "gameweek",
        F.avg("total_points").over(w).alias("form"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_gameweeks"),
        F.sum("minutes").over(w).cast("bigint").alias("minutes_5"))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form_of(player_stats(spark, data_dir))


def points_per_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    players = (decode.snapshot_players(decode.current_bootstrap(spark, data_dir))
               .where(F.col("now_cost") > 0).select("id", "position", "now_cost"))
    season = (player_stats(spark, data_dir).groupBy("id")
              .agg(F.sum("total_points").cast("bigint").alias("season_points")))
    rows = (players.join(season, "id", "left")
            .withColumn("season_points", F.coalesce("season_points", F.lit(0)).cast("bigint"))
            .withColumn("points_per_million", F.col("season_points") / (F.col("now_cost") / 10.0)))
    w = Window.partitionBy("position").orderBy(F.col("points_per_million").desc())
    return rows.select("id", "position", "now_cost", "season_points", "points_per_million",
                       F.rank().over(w).cast("int").alias("position_rank"))


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unbroken spell of a player at a team across snapshots."""
    snaps = decode.bootstrap_snapshots(spark, data_dir)
    order = decode.numbered_snapshots(snaps)
    listings = decode.snapshot_players(snaps).join(
        order.select("response_id", "snap"), "response_id").select("id", "snap", "team_id")
    w = Window.partitionBy("id").orderBy("snap")
    starts = (listings
              .withColumn("__new", F.when((F.lag("snap").over(w) == F.col("snap") - 1)
                                          & F.lag("team_id").over(w).eqNullSafe(F.col("team_id")), 0)
                          .otherwise(1))
              .withColumn("spell", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    spells = (starts.groupBy("id", "spell")
              .agg(F.first("team_id").alias("team_id"), F.min("snap").alias("first_snap"),
                   F.max("snap").alias("last_snap")))
    frm = order.select(F.col("snap").alias("first_snap"), F.col("fetched_at").alias("valid_from"))
    to = order.select((F.col("snap") - 1).alias("last_snap"), F.col("fetched_at").alias("valid_to"))
    return (spells.join(frm, "first_snap").join(to, "last_snap", "left")
            .select("id", "team_id", "valid_from", "valid_to"))


def player_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = decode.bootstrap_snapshots(spark, data_dir)
    listings = decode.snapshot_players(snaps).join(
        decode.numbered_snapshots(snaps).select("response_id", "snap"), "response_id")
    w = Window.partitionBy("id").orderBy("snap")
    prev = listings.select("id", "snap", F.col("fetched_at").alias("changed_at"),
                           F.lag("now_cost").over(w).alias("old_cost"),
                           F.col("now_cost").alias("new_cost"),
                           F.lag("snap").over(w).alias("prev_snap"))
    return (prev.where(F.col("prev_snap").isNotNull() & (F.col("old_cost") != F.col("new_cost")))
            .select("id", "changed_at", "old_cost", "new_cost",
                    (F.col("new_cost") - F.col("old_cost")).cast("int").alias("delta")))


def live_points_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a player's gameweek points between successive live fetches."""
    usable = (classified_feed(spark, data_dir, "live").where("usable")
              .select("response_id", "gameweek", "fetched_at", "body"))
    replies = latest_per_key(usable, ["response_id"])
    elements = (replies.select("gameweek", "response_id", "fetched_at",
                               F.inline(F.from_json("body", LIVE_SCHEMA).elements))
                .select("gameweek", "response_id", "fetched_at", "id",
                        F.from_json("stats", "total_points BIGINT, bonus BIGINT").alias("s")))
    non_empty = elements.select("gameweek", "response_id", "fetched_at").distinct()
    seq = non_empty.withColumn(
        "seq", F.row_number().over(Window.partitionBy("gameweek").orderBy("fetched_at", "response_id")))
    rows = elements.join(seq, ["gameweek", "response_id", "fetched_at"])
    w = Window.partitionBy("gameweek", "id").orderBy("seq")
    prev = rows.select("gameweek", "id", "seq", F.col("fetched_at").alias("revised_at"),
                       F.lag("seq").over(w).alias("prev_seq"),
                       F.lag("s.total_points").over(w).alias("old_points"),
                       F.col("s.total_points").alias("new_points"),
                       F.lag("s.bonus").over(w).alias("old_bonus"),
                       F.col("s.bonus").alias("new_bonus"))
    return (prev.where((F.col("prev_seq") == F.col("seq") - 1)
                       & ~F.col("old_points").eqNullSafe(F.col("new_points")))
            .select("gameweek", "id", "revised_at", "old_points", "new_points",
                    "old_bonus", "new_bonus"))


def gw_summary_as_of(spark: SparkSession, data_dir: str,
                     last_gameweek: int = LAST_GAMEWEEK) -> DataFrame:
    """Summary columns using each player's team as it was in that gameweek.

    The as-of snapshot of gameweek g is the latest usable bootstrap fetched
    before the deadline of g+1 (the current one for the last gameweek or
    when none qualifies).  Deadlines are bounded by the season calendar: each
    snapshot is added to the gameweeks it can stand for, and the latest one of
    each is kept with partial aggregates.
    """
    snaps = decode.bootstrap_snapshots(spark, data_dir)
    current = decode.current_bootstrap(spark, data_dir)
    calendar = decode.snapshot_events(current).where(F.col("gameweek").between(2, last_gameweek) & F.col("deadline").isNotNull())
    deadlines = calendar.groupBy().agg(F.collect_list(F.struct((F.col("gameweek") - 1).alias("gameweek"), "deadline")).alias("d"))
    known = F.from_json(F.lit(deadlines.select(F.to_json("d")).first()[0]), "array<struct<gameweek: int, deadline: timestamp>>")
    open_weeks = F.transform(F.filter(known, lambda d: F.col("fetched_at") < d.deadline), lambda d: d.gameweek)
    chosen = (snaps.select("fetched_at", "response_id", F.explode(open_weeks).alias("gameweek")).groupBy("gameweek")
              .agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("snap_id")))
    current_id = current.select("response_id").first()[0]
    weeks = spark.range(1, last_gameweek + 1).select(F.col("id").cast("int").alias("gameweek"))
    as_of = (weeks.join(chosen, "gameweek", "left")
             .select("gameweek", F.coalesce("snap_id", F.lit(current_id)).alias("response_id")))
    players = decode.snapshot_players(snaps).select("response_id", "id", "team_id")
    teams = decode.snapshot_teams(snaps).select("response_id", "team_id", "team_name")
    placed = (as_of.join(players, "response_id")
              .join(teams, ["response_id", "team_id"], "left")
              .select("gameweek", "id", "team_id", "team_name"))
    stats = decode.live_stats(spark, data_dir, schema=[("total_points", "BIGINT")])
    events = list(range(2, last_gameweek + 1))
    wide = schedule.upcoming(decode.fixtures_feed(spark, data_dir, fail_without_usable=True, events=events),
                             decode.snapshot_teams(current).drop("response_id"))
    return (stats.join(F.broadcast(placed), ["gameweek", "id"], "left")
            .join(F.broadcast(wide), ["gameweek", "team_id"], "left")
            .select("id", "gameweek", "total_points", "team_id", "team_name",
                    *look_ahead_columns()))


def replacement_suggestions(spark: SparkSession, data_dir: str, gameweek: int = 30,
                            top: int = 3) -> DataFrame:
    """Up to ``top`` affordable, better-form players of the same position per own pick."""
    squads = decode.current_squads_for(spark, data_dir, OWN_MANAGER_ID, [gameweek])
    picks = (squads.where(~F.col("void"))
             .select(F.explode("p.picks.element").alias("pick_id"),
                     F.coalesce(F.col("p.entry_history.bank"), F.lit(0)).alias("bank")))
    players = (decode.snapshot_players(decode.current_bootstrap(spark, data_dir))
               .select("id", "position", "now_cost"))
    form = (form_of(player_stats(spark, data_dir)).where(F.col("gameweek") == gameweek - 1)
            .select("id", "form"))
    rated = (players.join(form, "id", "left")
             .withColumn("form", F.coalesce("form", F.lit(0.0))))
    mine = picks.join(rated.withColumnsRenamed({"id": "pick_id", "form": "pick_form",
                                                "now_cost": "pick_cost"}), "pick_id")
    candidates = rated.join(F.broadcast(picks.select(F.col("pick_id").alias("id"))), "id", "left_anti")
    paired = (mine.join(candidates, "position")
              .where((F.col("now_cost") <= F.col("pick_cost") + F.col("bank"))
                     & (F.col("form") > F.col("pick_form"))))
    w = Window.partitionBy("pick_id").orderBy(F.col("form").desc(), "now_cost", "id")
    return (paired.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("pick_id", F.col("rank").cast("int").alias("rank"),
                    F.col("id").alias("candidate_id"), "pick_form",
                    F.col("form").alias("candidate_form"), F.col("now_cost").alias("candidate_cost")))


def top_scorers_by_position(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    info = decode.player_info(spark, data_dir)
    season = season_stats_of(player_stats(spark, data_dir), info).where(F.col("position").between(1, 4))
    known = season.join(F.broadcast(info.select("id")), "id", "left_semi")
    w = Window.partitionBy("position").orderBy(F.col("total_points").desc(), "id")
    return (known.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("position", F.col("rank").cast("int").alias("rank"), "id", "full_name",
                    "total_points"))


def xg_overperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = player_stats(spark, data_dir)
    info = decode.player_info(spark, data_dir).select("id", "full_name")
    totals = (stats.groupBy("id")
              .agg(F.sum("minutes").cast("bigint").alias("minutes"),
                   F.sum("goals_scored").cast("bigint").alias("goals"),
                   F.coalesce(F.sum("expected_goals"), F.lit(0.0)).alias("xg"))
              .where(F.col("minutes") > 0))
    return (totals.join(F.broadcast(info), "id", "left")
            .select("id", "full_name", "minutes", "goals", "xg",
                    (F.col("goals") - F.col("xg")).alias("difference"),
                    ((F.col("goals") - F.col("xg")) * 90 / F.col("minutes")).alias("per_90")))


def team_fantasy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = player_stats(spark, data_dir)
    info = decode.player_info(spark, data_dir).select("id", "team_id")
    return (stats.join(F.broadcast(info), "id").where(F.col("team_id").isNotNull())
            .groupBy("gameweek", "team_id")
            .agg(F.sum("total_points").cast("bigint").alias("points"),
                 F.count(F.lit(1)).alias("players"),
                 F.count_if(F.col("goals_scored") > 0).alias("scorers")))


def points_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = player_stats(spark, data_dir).where(F.col("minutes") > 0)
    info = decode.player_info(spark, data_dir).select("id", "team_id", "position")
    fixtures = decode.fixtures_feed(spark, data_dir)
    sides = fixtures.select(
        "event", F.inline(F.array(
            F.struct(F.col("team_h").alias("team_id"), F.col("team_h_difficulty").alias("difficulty")),
            F.struct(F.col("team_a").alias("team_id"), F.col("team_a_difficulty").alias("difficulty")))))
    single = (sides.groupBy(F.col("event").alias("gameweek"), "team_id")
              .agg(F.count(F.lit(1)).alias("n"), F.first("difficulty").alias("difficulty"))
              .where(F.col("n") == 1).drop("n"))
    rows = (stats.join(F.broadcast(info), "id")
            .join(F.broadcast(single), ["gameweek", "team_id"]))
    return (rows.groupBy("position", "difficulty")
            .agg(F.count(F.lit(1)).alias("appearances"),
                 F.avg("total_points").alias("mean_points")))


# Legal starting elevens: exactly one goalkeeper, 3-5 defenders, 2-5
# midfielders and 1-3 forwards, eleven players in all.
FORMATIONS = [(1, d, m, f) for d in range(3, 6) for m in range(2, 6) for f in range(1, 4)
              if 1 + d + m + f == 11]


def dream_team_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best legal eleven per gameweek: best top-n sums per position over the formations."""
    stats = player_stats(spark, data_dir).select("gameweek", "id", "total_points")
    info = decode.player_info(spark, data_dir).select("id", "position")
    rows = stats.join(F.broadcast(info), "id").where(F.col("position").between(1, 4))
    w = Window.partitionBy("gameweek", "position").orderBy(F.col("total_points").desc(), "id")
    tops = (rows.withColumn("n", F.row_number().over(w)).where(F.col("n") <= 5)
            .withColumn("best_n", F.sum("total_points").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    wide = (tops.groupBy("gameweek")
            .pivot("position", [1, 2, 3, 4])
            .agg(F.map_from_entries(F.collect_list(F.struct("n", "best_n")))))
    options = []
    for g, d, m, f in FORMATIONS:
        options.append(F.col("1")[g] + F.col("2")[d] + F.col("3")[m] + F.col("4")[f])
    best = F.greatest(*options) if len(options) > 1 else options[0]
    return wide.select("gameweek", best.cast("bigint").alias("best_points"))
