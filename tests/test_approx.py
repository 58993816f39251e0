"""Approximate jobs stay within their stated error of exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchday.plans import approx, squads


def test_distinct_owners_within_five_percent(spark, sf_medium):
    got = {r.player_id: r.approx_owners for r in approx.approx_distinct_owners(spark, sf_medium).collect()}
    picks = squads.decode.squad_picks(spark, sf_medium, gameweeks=squads.SCORED_GAMEWEEKS)
    exact = {r.id: r.n for r in picks.groupBy("id")
             .agg(F.count_distinct("manager_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for pid, n in exact.items():
        assert abs(got[pid] - n) <= 0.05 * n + (0 if n >= 100 else 1)


def test_quantiles_within_rank_band(spark, sf_small):
    got = {r.gameweek: r for r in approx.approx_points_quantiles(spark, sf_small).collect()}
    points = squads.manager_gameweek_points(spark, sf_small).toPandas()
    for g, frame in points.groupby("gameweek"):
        values = sorted(frame.net_points)
        n = len(values)
        row = got[g]
        assert row.managers == n
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_captains_cover_every_heavy_player(spark, sf_small):
    got = {(r.gameweek, r.player_id): r.share_pct_approx
           for r in approx.approx_heavy_captains(spark, sf_small).collect()}
    choices = squads.captain_choices(spark, sf_small).collect()
    for r in choices:
        if r.share_pct >= 5:
            assert abs(got[(r.gameweek, r.player_id)] - r.share_pct) <= 1
    assert all(v >= 4 for v in got.values())


def test_sampled_ownership_reads_only_the_sample(spark, sf_small):
    rows = approx.sampled_ownership(spark, sf_small).collect()
    assert rows
    assert all(0 < r.ownership_pct <= 100 and r.owners <= r.sample_squads for r in rows)


def test_sampled_ownership_matches_reference_sql(spark, sf_small):
    from compare import assert_same
    from matchday.plans import squads_sql
    assert_same(approx.sampled_ownership(spark, sf_small), sf_small, squads_sql.SAMPLED_OWNERSHIP_SQL)
