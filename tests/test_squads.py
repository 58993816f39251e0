"""Squad scoring, ranking and ownership jobs against reference SQL."""

from __future__ import annotations

import pytest

from matchday.plans import squads, squads_sql
from compare import assert_same

CASES = [
    ("manager_gameweek_points", squads.manager_gameweek_points, squads_sql.MANAGER_GAMEWEEK_POINTS_SQL),
    ("manager_season_totals", squads.manager_season_totals, squads_sql.MANAGER_SEASON_TOTALS_SQL),
    ("overall_rank", squads.overall_rank, squads_sql.OVERALL_RANK_SQL),
    ("captain_outcome", squads.captain_outcome, squads_sql.CAPTAIN_OUTCOME_SQL),
    ("bench_points", squads.bench_points, squads_sql.BENCH_POINTS_SQL),
    ("chip_usage", squads.chip_usage, squads_sql.CHIP_USAGE_SQL),
    ("squad_value_trend", squads.squad_value_trend, squads_sql.SQUAD_VALUE_TREND_SQL),
    ("my_team_vs_field", squads.my_team_vs_field, squads_sql.MY_TEAM_VS_FIELD_SQL),
    ("transfer_activity", squads.transfer_activity, squads_sql.TRANSFER_ACTIVITY_SQL),
    ("player_ownership", squads.player_ownership, squads_sql.PLAYER_OWNERSHIP_SQL),
    ("effective_ownership", squads.effective_ownership, squads_sql.EFFECTIVE_OWNERSHIP_SQL),
    ("captain_choices", squads.captain_choices, squads_sql.CAPTAIN_CHOICES_SQL),
    ("squad_changes", squads.squad_changes, squads_sql.SQUAD_CHANGES_SQL),
    ("differential_picks", squads.differential_picks, squads_sql.DIFFERENTIAL_PICKS_SQL),
    ("squad_overlap", squads.squad_overlap, squads_sql.SQUAD_OVERLAP_SQL),
    ("player_pair_coownership", squads.player_pair_coownership, squads_sql.PLAYER_PAIR_COOWNERSHIP_SQL),
    ("own_manager_poll_history", squads.own_manager_poll_history, squads_sql.OWN_MANAGER_POLL_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)

MORE = [
    ("mini_league_standings", squads.mini_league_standings, squads_sql.MINI_LEAGUE_STANDINGS_SQL),
    ("transfer_trends", squads.transfer_trends, squads_sql.TRANSFER_TRENDS_SQL),
    ("ownership_by_region", squads.ownership_by_region, squads_sql.OWNERSHIP_BY_REGION_SQL),
    ("squad_summary", squads.squad_summary, squads_sql.SQUAD_SUMMARY_SQL),
    ("gameweek_score_distribution", squads.gameweek_score_distribution,
     squads_sql.GAMEWEEK_SCORE_DISTRIBUTION_SQL),
    ("transfer_payoff", squads.transfer_payoff, squads_sql.TRANSFER_PAYOFF_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_more_match_reference_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)
