"""Updating a stored season from an API, refreshing stale gameweeks, and what a publish changes.

All replies are made up for the tests; the season is the hand-worked one of ``test_golden``.
"""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchday.functions.schemas import STRING_METRICS
from matchday.plans import fetching, season
from matchday.sources import fetch, landing, storage
from test_golden import _case, _land

BASE = fetch.DEFAULT_BASE_URL
LANDED_AT = datetime(2026, 8, 3, 12)       # when the season's live reply of gameweek 2 was fetched


def live(*players):
    return json.dumps({"elements": [{"id": i, "stats": {"total_points": p, **dict.fromkeys(STRING_METRICS, "0.0")}}
                                    for i, p in players]})


def recorded(spark, *replies):
    return fetch.recorded_api(spark.createDataFrame(
        [(BASE + path, at, status, body) for path, at, status, body in replies],
        "url string, replied_at timestamp, status int, body string"))


def tracked(spark):
    return spark.createDataFrame([(1, None)], "manager_id long, removed_at timestamp")


def points(table):
    return {(r.gameweek, r.id): (r.total_points, r.full_name) for r in table.collect()}


def test_week_from_api_to_table(spark, tmp_path):
    root, name = str(tmp_path), "test_updated_season"
    where = {"table": name, "table_location": f"{root}/tables"}
    before = points(season.refresh_season(spark, _land(_case()), root, 2026, manager_id=1, **where))
    players = [{"id": 10, "first_name": "Ada", "second_name": "Rock", "team": 1, "element_type": 3}]
    api = recorded(
        spark,
        ("/bootstrap-static/", datetime(2026, 9, 9), 200, json.dumps({"elements": players, "teams": _case()["teams"]})),
        ("/event/2/live/", LANDED_AT, 200, live((10, 8))),                      # as old as the landed reply
        ("/event/3/live/", datetime(2026, 9, 9), 200, live()),
        ("/fixtures/?event=3", datetime(2026, 9, 9), 503, "<html>"),
        ("/event/1/live/", datetime(2026, 9, 9), 200, live((10, -5))))          # not asked for
    for _ in range(2):
        table = season.update_season(tracked(spark), api, root, 2026, [2, 3], manager_id=1, pause=0.0, **where)
        after = points(table)
        assert after[2, 10] == (8, "Ada Rock") and (2, 11) not in after
        assert {k: v for k, v in after.items() if k[0] != 2} == {k: v for k, v in before.items() if k[0] != 2}
        # The failed fixture list leaves the earlier one current.
        assert table.where("gameweek = 2").first().team_to_play_1 == "Dune, Birch"
    quarantined = spark.read.parquet(f"{season.validated_path(root, 2026)}/quarantined_responses")
    assert {(r.feed, r.gameweek, r.reason) for r in quarantined.collect()} == {("fixtures", 3, "status")}


def flaky(folder, failures):
    """A transport whose every URL fails ``failures`` times; it counts its calls in files of ``folder``."""
    def transport(url, timeout):
        path = f"{folder}/{url.replace('/', '_')}"
        with open(path, "a") as log:
            log.write(".")
        if os.path.getsize(path) <= failures:
            return (503, "<html>busy</html>", None) if "live" in url else (None, None, "timed out")
        return 200, '{"elements": [], "teams": []}' if "fixtures" not in url else "[]", None
    return transport


def test_only_missing_requests_are_fetched_again(spark, tmp_path):
    calls, folder = tmp_path / "calls", str(tmp_path / "landing")
    calls.mkdir()
    api = fetch.http_api(flaky(str(calls), 2), tasks=2, per_second=1000.0)
    first = fetching.fetch_missing(tracked(spark), api, folder, [1], attempts=2, pause=0.0)
    assert {(r.feed, r.outcome, r.status) for r in first.collect()} == {
        ("live", "failed", 503), ("bootstrap", "unanswered", None), ("fixtures", "unanswered", None), ("picks", "unanswered", None)}
    second = fetching.fetch_missing(tracked(spark), api, folder, [1], attempts=2, pause=0.0)
    assert {(r.outcome, r.status) for r in second.collect()} == {("filled", 200)} and second.count() == 8
    third = fetching.fetch_missing(tracked(spark), api, folder, [1, 2], attempts=1, pause=0.0)
    assert {r.url for r in third.collect()} == {BASE + p for p in ("/event/2/live/", "/fixtures/?event=7", "/entry/1/event/2/picks/")}
    assert sorted(os.path.getsize(f) for f in calls.iterdir()) == [1] * 3 + [3] * 8
    ids = landing.read_all_feeds(spark, folder).select("response_id")
    assert ids.count() == ids.distinct().count() == 8 * 3 + 3


def test_stale_gameweeks_only(spark, tmp_path):
    root, case = str(tmp_path), _case()
    season.run_summary(spark, _land(case), root, 2026, manager_id=1)
    path = season.summary_path(root, 2026)
    before = points(storage.read_dataset(spark, path))
    assert season.refresh_stale(spark, _land(case), root, 2026, manager_id=1) == []
    # New names make nothing stale; the other changes do, each for the gameweeks that use it.
    case["elements"][0]["second_name"] = "Rock"
    assert season.refresh_stale(spark, _land(case), root, 2026, manager_id=1) == []
    case["fixtures"][7] = [{"team_h": 2, "team_a": 4}]
    case["live"][38] = []
    case["picks"][1]["picks"][0]["multiplier"] = 3
    assert season.refresh_stale(spark, _land(case), root, 2026, manager_id=1) == [1, 2]
    after = points(storage.read_dataset(spark, path))
    assert after[1, 10] == (9, "Ada Rock") and after[38, 10] == before[38, 10] == (5, "Ada Stone")
    assert season.refresh_stale(spark, _land(case), root, 2026, manager_id=1) == []
    assert season.refresh_stale(spark, _land(case), root, 2026, manager_id=2) == [1, 2]


def test_failed_load_leaves_the_old_table(spark, tmp_path):
    name = "test_kept_table"
    storage.publish_table(spark.sql("SELECT 1L AS id, 1 AS gameweek"), name, f"{tmp_path}/t")
    failing = spark.sql("SELECT id, 1 + CAST(id / 900 AS INT) AS gameweek, assert_true(id < 900) AS x FROM range(1000)")
    with pytest.raises(Exception, match="assert|is not true"):
        storage.publish_table(failing.select("id", "gameweek", F.col("x").cast("string")), name, f"{tmp_path}/t")
    assert [tuple(r) for r in spark.table(name).select("id", "gameweek").collect()] == [(1, 1)]


def test_row_changes(spark):
    old = spark.sql("SELECT * FROM VALUES (1, 1L, 'a', 1L, 5), (1, 2L, 'b', NULL, 5), (1, 3L, 'c', 3L, 5), (2, 1L, 'é', 1L, NULL) "
                    "AS t(gameweek, id, name, points, gone)")
    new = spark.sql("SELECT * FROM VALUES (1, 1L, 'a ', 1D, '5'), (1, 3L, 'c', 3.5D, '6'), (2, 1L, 'é', 1D, NULL), (3, 1L, 'x', 0D, '') "
                    "AS t(gameweek, id, name, points, gone)").withColumn("new", F.lit(None).cast("int"))
    got = sorted(map(tuple, storage.row_changes(old, new, ["gameweek", "id"]).collect()))
    assert got == [(1, 1, "changed", ["name"]), (1, 2, "removed", []), (1, 3, "changed", ["gone", "points"]), (3, 1, "added", [])]
    assert storage.row_changes(old, old, ["gameweek", "id"]).count() == 0
