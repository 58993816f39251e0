"""Player and team jobs against reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from matchday.operators import decode
from matchday.plans import feeds, players, players_sql, teams
from matchday.sources import landing
from compare import assert_same, duckdb_result

CASES = [
    ("player_season_stats", players.player_season_stats, players_sql.PLAYER_SEASON_STATS_SQL),
    ("player_form", players.player_form, players_sql.PLAYER_FORM_SQL),
    ("points_per_cost", players.points_per_cost, players_sql.POINTS_PER_COST_SQL),
    ("player_price_changes", players.player_price_changes, players_sql.PLAYER_PRICE_CHANGES_SQL),
    ("player_team_history", players.player_team_history, players_sql.PLAYER_TEAM_HISTORY_SQL),
    ("live_points_revisions", players.live_points_revisions, players_sql.LIVE_POINTS_REVISIONS_SQL),
    ("top_scorers_by_position", players.top_scorers_by_position, players_sql.TOP_SCORERS_BY_POSITION_SQL),
    ("xg_overperformance", players.xg_overperformance, players_sql.XG_OVERPERFORMANCE_SQL),
    ("team_fantasy_points", players.team_fantasy_points, players_sql.TEAM_FANTASY_POINTS_SQL),
    ("points_by_difficulty", players.points_by_difficulty, players_sql.POINTS_BY_DIFFICULTY_SQL),
    ("fixture_difficulty_next5", teams.fixture_difficulty_next5, players_sql.FIXTURE_DIFFICULTY_NEXT5_SQL),
    ("double_blank_gameweeks", teams.double_blank_gameweeks, players_sql.DOUBLE_BLANK_GAMEWEEKS_SQL),
    ("team_gameweek_results", teams.team_gameweek_results, players_sql.TEAM_GAMEWEEK_RESULTS_SQL),
    ("league_table", teams.league_table, players_sql.LEAGUE_TABLE_SQL),
    ("team_form", teams.team_form, players_sql.TEAM_FORM_SQL),
    ("schedule_changes", teams.schedule_changes, players_sql.SCHEDULE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_dream_team_is_best_legal_eleven(spark, sf_small):
    """The best eleven equals an exhaustive search over formations on the same points."""
    got = {r.gameweek: r.best_points for r in players.dream_team_points(spark, sf_small).collect()}
    rows = duckdb_result(sf_small, "WITH" + players_sql.SNAPSHOTS + """
        SELECT s.gameweek, p.position, s.total_points FROM live_stats s
        JOIN player_info p ON p.id = s.id WHERE p.position BETWEEN 1 AND 4""")
    expected = {}
    for g, frame in rows.groupby("gameweek"):
        by_pos = {p: sorted(frame[frame.position == p].total_points, reverse=True) for p in (1, 2, 3, 4)}
        best = None
        for d in range(3, 6):
            for m in range(2, 6):
                f = 10 - d - m
                if not 1 <= f <= 3:
                    continue
                need = {1: 1, 2: d, 3: m, 4: f}
                if any(len(by_pos[p]) < n for p, n in need.items()):
                    continue
                total = sum(sum(by_pos[p][:n]) for p, n in need.items())
                best = total if best is None else max(best, total)
        expected[int(g)] = best
    assert got == expected

MORE = [
    ("bootstrap_players", feeds.bootstrap_players, players_sql.BOOTSTRAP_PLAYERS_SQL),
    ("gameweek_calendar", feeds.gameweek_calendar, players_sql.GAMEWEEK_CALENDAR_SQL),
    ("squad_fixture_outlook", teams.squad_fixture_outlook, players_sql.SQUAD_FIXTURE_OUTLOOK_SQL),
    ("gw_summary_as_of", players.gw_summary_as_of, players_sql.GW_SUMMARY_AS_OF_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_more_match_reference_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_replacements_by_hand(spark, sf_small):
    squad = feeds.squad_picks(spark, sf_small).where("manager_id = 27182 and gameweek = 30").collect()
    body = (landing.read_feed(spark, sf_small, "picks").where("manager_id = 27182 and gameweek = 30 and status = 200")
            .orderBy(F.desc("fetched_at"), F.desc("response_id")).first().body)
    bank = json.loads(body)["entry_history"]["bank"] or 0
    form = {r.id: r.form for r in players.player_form(spark, sf_small).where("gameweek = 29").collect()}
    known = {r.id: r for r in decode.snapshot_players(decode.current_bootstrap(spark, sf_small)).collect()}
    mine, want = {r.id for r in squad}, []
    for pick in (known[i] for i in mine if i in known):
        better = [p for p in known.values() if p.id not in mine and p.position == pick.position
                  and p.now_cost <= pick.now_cost + bank and form.get(p.id, 0.0) > form.get(pick.id, 0.0)]
        better.sort(key=lambda p: (-form.get(p.id, 0.0), p.now_cost, p.id))
        want += [(pick.id, rank, p.id) for rank, p in enumerate(better[:3], 1)]
    got = [tuple(r)[:3] for r in players.replacement_suggestions(spark, sf_small).collect()]
    assert want and sorted(got) == sorted(want)
