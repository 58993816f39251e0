"""Approximate and sampled summaries for quick looks at the full crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode, ownership, scoring
from .squads import SCORED_GAMEWEEKS, live_points


def approx_distinct_owners(spark: SparkSession, data_dir: str,
                           relative_error: float = 0.01) -> DataFrame:
    """Distinct managers ever owning each player, from a HyperLogLog++ sketch.

    The sketch is merged map-side, so a player in most squads costs one
    sketch per task in the shuffle; ``relative_error`` is the sketch's
    standard error (1 percent keeps results well within 5 percent).
    """
    picks = decode.squad_picks(spark, data_dir, gameweeks=SCORED_GAMEWEEKS)
    return (picks.groupBy(F.col("id").alias("player_id"))
            .agg(F.approx_count_distinct("manager_id", rsd=relative_error)
                 .cast("double").alias("approx_owners")))


def approx_points_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of manager net points per gameweek.

    ``percentile_approx`` keeps a bounded-size summary per gameweek; with
    ``accuracy`` 10000 the returned value's rank is within n/10000 of the
    exact one.
    """
    points = scoring.manager_gameweek_points(decode.current_squads(spark, data_dir),
                                             live_points(spark, data_dir))
    q = F.percentile_approx("net_points", [0.1, 0.5, 0.9], accuracy)
    return (points.groupBy("gameweek")
            .agg(F.count(F.lit(1)).alias("managers"), q.alias("q"))
            .select("gameweek", "managers",
                    F.col("q")[0].cast("bigint").alias("p10"),
                    F.col("q")[1].cast("bigint").alias("p50"),
                    F.col("q")[2].cast("bigint").alias("p90")))


def approx_heavy_captains(spark: SparkSession, data_dir: str,
                          min_share: float = 5.0) -> DataFrame:
    """Players captained by at least ``min_share`` percent of a gameweek's squads.

    Captain counts per player are a combining aggregation, cheap enough to
    keep exact, so the shares reported carry no sketch error.
    """
    picks = decode.squad_picks(spark, data_dir)
    totals = ownership.squad_counts(picks)
    caps = (picks.where(F.col("is_captain") == 1)
            .groupBy("gameweek", F.col("id").alias("player_id"))
            .agg(F.count_distinct("manager_id").alias("captains")))
    shares = (caps.join(F.broadcast(totals), "gameweek")
              .select("gameweek", "player_id",
                      (F.lit(100.0) * F.col("captains") / F.col("squads")).alias("share_pct_approx")))
    return shares.where(F.col("share_pct_approx") >= min_share)


def sampled_ownership(spark: SparkSession, data_dir: str, modulus: int = 10,
                      remainder: int = 3) -> DataFrame:
    """Ownership among a fixed one-in-``modulus`` sample of managers.

    Sampling is the point of the job: it reads only managers whose id leaves
    ``remainder`` modulo ``modulus``, a filter applied before decoding.
    """
    picks = decode.squad_picks(spark, data_dir).where(F.col("manager_id") % modulus == remainder)
    owned = picks.select("gameweek", "manager_id", "id").distinct()
    totals = owned.groupBy("gameweek").agg(F.count_distinct("manager_id").alias("sample_squads"))
    counts = owned.groupBy("gameweek", F.col("id").alias("player_id")).agg(
        F.count(F.lit(1)).alias("owners"))
    return (counts.join(F.broadcast(totals), "gameweek")
            .select("gameweek", "player_id", "sample_squads", "owners",
                    (F.lit(100.0) * F.col("owners") / F.col("sample_squads")).alias("ownership_pct")))
