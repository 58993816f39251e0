"""A hand-worked season on made-up replies, and its edge-case variants.

Every value below is invented for the test.  Bodies are JSON text as the API
would send them; the expected summary was worked out by hand.
"""

from __future__ import annotations

import copy
import json
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest

from matchday.operators.validation import store_validated
from matchday.plans import season
from matchday.sources import fetch
from matchday.functions.schemas import STRING_METRICS

TEAMS = [{"id": 1, "name": "Alder"}, {"id": 2, "name": "Birch"},
         {"id": 3, "name": "Cedar"}, {"id": 4, "name": "Dune"}]
ELEMENTS = [
    {"id": 10, "first_name": "Ada", "second_name": "Stone", "team": 1, "element_type": 3},
    {"id": 11, "first_name": "Bo", "second_name": "Núñez", "team": 2, "element_type": 4},
    {"id": 12, "first_name": "Cy", "second_name": "Reed", "team": 3, "element_type": 2},
    {"id": 13, "first_name": "Di", "second_name": "Vale", "team": 9, "element_type": 1},
]
LIVE = {
    1: [(10, 9, "41.2"), (11, 2, "3.0"), (12, -1, "0.0"), (13, 0, ""), (99, 1, "1.5")],
    2: [(10, 3, "7.4"), (11, 6, "20.8")],
    3: [],
    38: [(10, 5, "12.0")],
}
FIXTURES = {1: [(1, 2)], 2: [(1, 3), (2, 4)], 3: [(4, 1), (1, 2)], 4: [], 5: [(2, 3), (3, 2)],
            6: [(3, 1)], 7: [(1, 4)]}
PICKS = {
    1: {"picks": [
        {"element": 10, "position": 1, "multiplier": 2, "is_captain": True, "is_vice_captain": False},
        {"element": 77, "position": 2, "multiplier": 1, "is_captain": False, "is_vice_captain": False},
        {"element": 11, "position": 12, "multiplier": 0, "is_captain": False, "is_vice_captain": True}]},
    2: {"detail": "Not found."},
    38: {"picks": []},
}

# gameweek, id, total_points, influence, full_name, team_name, my_team_position, multiplier,
# is_captain, is_vice_captain, team_to_play_1 .. team_to_play_5
EXPECTED = [
    (1, 10, 9, 41.2, "Ada Stone", "Alder", 1, 2, 1, 0, "Cedar", "Dune, Birch", None, None, "Cedar"),
    (1, 11, 2, 3.0, "Bo Núñez", "Birch", 12, 0, 0, 1, "Dune", "Alder", None, "Cedar, Cedar", None),
    (1, 12, -1, 0.0, "Cy Reed", "Cedar", None, None, None, None, "Alder", None, None, "Birch, Birch", "Alder"),
    (1, 13, 0, None, "Di Vale", None, None, None, None, None, None, None, None, None, None),
    (1, 99, 1, 1.5, None, None, None, None, None, None, None, None, None, None, None),
    (2, 10, 3, 7.4, "Ada Stone", "Alder", None, None, None, None, "Dune, Birch", None, None, "Cedar", "Dune"),
    (2, 11, 6, 20.8, "Bo Núñez", "Birch", None, None, None, None, "Alder", None, "Cedar, Cedar", None, None),
    (38, 10, 5, 12.0, "Ada Stone", "Alder", None, None, None, None, None, None, None, None, None),
]
COLUMNS = ["gameweek", "id", "total_points", "influence", "full_name", "team_name",
           "my_team_position", "multiplier", "is_captain", "is_vice_captain",
           "team_to_play_1", "team_to_play_2", "team_to_play_3", "team_to_play_4", "team_to_play_5"]


def _case():
    return {"teams": copy.deepcopy(TEAMS), "elements": copy.deepcopy(ELEMENTS),
            "live": {g: [{"id": i, "stats": {"total_points": p, **{m: v for m in STRING_METRICS}}}
                         for i, p, v in rows] for g, rows in LIVE.items()},
            "fixtures": {g: [{"team_h": h, "team_a": a} for h, a in rows] for g, rows in FIXTURES.items()},
            "picks": copy.deepcopy(PICKS), "raw": {}}


def _land(case) -> str:
    folder = tempfile.mkdtemp(prefix="matchday-golden-")
    t0 = datetime(2026, 8, 1, 12, 0, 0)
    base = "https://fantasy-feed.invalid/api"

    def body(value):
        return value if isinstance(value, str) else json.dumps(value)

    boot = pd.DataFrame([{"response_id": 1, "url": f"{base}/bootstrap-static/", "fetched_at": t0,
                          "status": 200, "body": case["raw"].get("bootstrap",
                                                                  body({"elements": case["elements"],
                                                                        "teams": case["teams"]}))}])
    live = pd.DataFrame([{"response_id": 100 + g, "gameweek": g, "url": f"{base}/event/{g}/live/",
                          "fetched_at": t0 + timedelta(days=g), "status": 200,
                          "body": case["raw"].get(("live", g), body({"elements": els}))}
                         for g, els in case["live"].items()])
    fixtures = pd.DataFrame([{"response_id": 200 + g, "gameweek": g,
                              "url": f"{base}/fixtures/?event={g}", "fetched_at": t0, "status": 200,
                              "body": case["raw"].get(("fixtures", g), body(case["fixtures"].get(g, [])))}
                             for g in range(1, 44)])
    picks = pd.DataFrame([{"response_id": 300 + g, "manager_id": 1, "gameweek": g,
                           "url": f"{base}/entry/1/event/{g}/picks/", "fetched_at": t0 + timedelta(days=g),
                           "ingested_at": t0 + timedelta(days=g), "status": 200, "body": body(p)}
                          for g, p in case["picks"].items()])
    for name, frame in (("bootstrap_responses", boot), ("live_responses", live),
                        ("fixture_responses", fixtures), ("pick_responses", picks)):
        for col in ("gameweek", "status"):
            if col in frame:
                frame[col] = frame[col].astype("int32")
        for col in ("fetched_at", "ingested_at"):
            if col in frame:
                frame[col] = pd.to_datetime(frame[col]).dt.tz_localize("UTC")
        frame.to_parquet(f"{folder}/{name}.parquet", index=False, coerce_timestamps="us")
    return folder


def _summary(spark, case, **kwargs):
    return season.summary(spark, _land(case), manager_id=1, **kwargs)


def _selected(df):
    rows = [tuple(r) for r in df.select(*COLUMNS).collect()]
    return sorted(rows, key=lambda r: (r[0], r[1]))


def test_golden_summary(spark):
    df = _summary(spark, _case())
    got = _selected(df)
    assert len(got) == len(EXPECTED)
    for a, b in zip(got, EXPECTED):
        assert a[:3] == b[:3] and a[4:] == b[4:]
        assert (a[3] is None and b[3] is None) or abs(a[3] - b[3]) < 1e-9
    for metric in STRING_METRICS:
        assert dict(df.dtypes)[metric] == "double"


def test_malformed_pick_voids_the_squad(spark):
    case = _case()
    del case["picks"][1]["picks"][1]["multiplier"]
    rows = _selected(_summary(spark, case))
    assert all(r[6] is None for r in rows if r[0] == 1)


def test_unknown_opponent_fails_naming_it(spark):
    case = _case()
    case["fixtures"][2].append({"team_h": 1, "team_a": 9})
    with pytest.raises(Exception, match="not a known team: 9"):
        _summary(spark, case).collect()


def test_junk_metric_fails(spark):
    case = _case()
    case["live"][1][0]["stats"]["influence"] = "abc"
    with pytest.raises(Exception, match="influence is not a number"):
        _summary(spark, case).collect()


def test_absent_metric_is_null_double(spark):
    case = _case()
    for rows in case["live"].values():
        for e in rows:
            e["stats"].pop("threat")
    df = _summary(spark, case, stats_schema=None)
    assert dict(df.dtypes)["threat"] == "double"
    assert df.where("threat is not null").count() == 0


def test_null_name_part_gives_null_full_name(spark):
    case = _case()
    case["elements"][0]["second_name"] = None
    rows = _selected(_summary(spark, case))
    assert all(r[4] is None for r in rows if r[1] == 10)


@pytest.mark.parametrize("key", [("live", 2), ("fixtures", 3)])
def test_unusable_needed_reply_fails(spark, key):
    case = _case()
    case["raw"][key] = '{"detail": "x"}' if key[0] == "live" else "<html>"
    with pytest.raises(Exception, match="no usable"):
        _summary(spark, case, gameweeks=[1, 2]).collect()


def test_stats_key_named_like_a_fixed_column_is_rejected(spark):
    case = _case()
    case["live"][1][0]["stats"]["position"] = 3
    with pytest.raises(ValueError, match="position"):
        _summary(spark, case)


def test_null_team_ids_do_not_match(spark):
    case = _case()
    case["elements"][2]["team"] = None
    case["teams"].append({"id": None, "name": "Nowhere"})
    rows = _selected(_summary(spark, case))
    assert all(r[5] is None for r in rows if r[1] == 12)


def test_error_pages_are_not_an_empty_squad(spark):
    case = _case()
    case["picks"][1] = "<html>Bad gateway</html>"
    with pytest.raises(Exception, match="no picks reply is JSON for gameweek 1"):
        _summary(spark, case).collect()
    assert _summary(spark, case, gameweeks=[2]).count() == 2


def test_from_requests_to_summary(spark, tmp_path):
    source = _land(_case())
    names = ["bootstrap_responses", "live_responses", "fixture_responses", "pick_responses"]
    replies = {r.url: r.body for name in names for r in pd.read_parquet(f"{source}/{name}.parquet").itertuples()}
    tracked = spark.createDataFrame([(1, None)], "manager_id long, removed_at timestamp")
    plan = fetch.request_plan(spark, tracked, [1, 2, 3, 38])

    def transport(url, timeout):
        return (200, replies[url], None) if url in replies else (404, '{"detail": "Not found."}', None)

    landed = fetch.land(fetch.fetch(plan, transport, tasks=2), str(tmp_path))
    assert landed.count() == plan.count()
    got = _selected(season.summary(spark, str(tmp_path), manager_id=1, gameweeks=[1, 2, 3, 38]))
    assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in EXPECTED]


def test_stored_verdicts_can_be_decoded(spark, tmp_path):
    case = _case()
    case["raw"][("live", 3)] = "<html>Bad gateway</html>"
    verdicts = store_validated(spark, _land(case), str(tmp_path))
    assert [(r.feed, r.gameweek, r.reason) for r in verdicts.where("not usable").collect()] == [("live", 3, "not_json")]
    assert spark.read.parquet(f"{tmp_path}/quarantined_responses").count() == 1
    assert season.summary(spark, str(tmp_path), manager_id=1, gameweeks=[1, 2]).count() == 7
