"""Feed decoding and the gameweek summary against reference SQL."""

from __future__ import annotations

import pytest

from matchday.plans import feeds, feeds_sql
from compare import assert_same

CASES = [
    ("live_stats", feeds.live_stats, feeds_sql.LIVE_STATS_SQL),
    ("player_info", feeds.player_info, feeds_sql.PLAYER_INFO_SQL),
    ("bootstrap_teams", feeds.bootstrap_teams, feeds_sql.BOOTSTRAP_TEAMS_SQL),
    ("fixtures_feed", feeds.fixtures_feed, feeds_sql.FIXTURES_FEED_SQL),
    ("squad_picks", feeds.squad_picks, feeds_sql.SQUAD_PICKS_SQL),
    ("fixtures_mirrored", feeds.fixtures_mirrored, feeds_sql.FIXTURES_MIRRORED_SQL),
    ("opponents_by_gameweek", feeds.opponents_by_gameweek, feeds_sql.OPPONENTS_BY_GAMEWEEK_SQL),
    ("upcoming_wide", feeds.upcoming_wide, feeds_sql.UPCOMING_WIDE_SQL),
    ("stats_with_players", feeds.stats_with_players, feeds_sql.STATS_WITH_PLAYERS_SQL),
    ("stats_with_squad", feeds.stats_with_squad, feeds_sql.STATS_WITH_SQUAD_SQL),
    ("gw_summary", feeds.gw_summary, feeds_sql.GW_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)
