"""Physical plans keep to the intended shape: no Python rows, no cartesian joins, pushed filters."""

from __future__ import annotations

import re
import tempfile

from matchday.operators import decode
from matchday.plans import season, squads
from matchday.sources import storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_has_no_python_or_cartesian(spark, sf_small):
    plan = _plan(season.summary(spark, sf_small, gameweeks=[3, 4]))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "PushedFilters: [In(gameweek" in plan or "PushedFilters: [IsNotNull(gameweek), In(gameweek" in plan


def test_one_manager_is_filtered_at_the_scan(spark, sf_small):
    plan = _plan(decode.squad_picks(spark, sf_small, manager_id=27182))
    assert "EqualTo(manager_id,27182)" in plan


def test_scoring_reuses_squad_partitioning(spark, sf_small):
    plan = _plan(squads.manager_gameweek_points(spark, sf_small))
    # One exchange for the current-squad selection, none for the per-squad sum.
    assert plan.count("Exchange hashpartitioning(manager_id") == 1


def test_partition_read_prunes(spark, sf_small):
    root = tempfile.mkdtemp(prefix="matchday-plan-")
    season.run_summary(spark, sf_small, root, 2026, gameweeks=[16, 17])
    part = storage.read_dataset(spark, season.summary_path(root, 2026), 17)
    assert part.inputFiles() and all("/gameweek=17/" in f for f in part.inputFiles())


def test_current_reply_selection_combines_before_the_shuffle(spark, sf_small):
    plan = _plan(decode.current_squads(spark, sf_small))
    partial = plan.find("partial_max_by")
    final_exchange = plan.find("Exchange hashpartitioning(manager_id")
    # The printed plan lists the final aggregate first, then the exchange,
    # then the partial aggregate that runs before it on every task.
    assert partial != -1 and final_exchange != -1 and partial > final_exchange


def test_ownership_groups_no_picks_by_squad(spark, sf_small):
    for job in (squads.player_ownership, squads.differential_picks):
        plan = _plan(job(spark, sf_small))
        assert not re.search(r"Aggregate\(keys?=\[manager_id#\d+L?, gameweek#\d+, id#", plan), job.__name__


def test_pairs_are_made_within_a_squad(spark, sf_small, monkeypatch):
    plans, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, eager=True: plans.append(_plan(df)) or checkpoint(df, eager))
    squads.player_pair_coownership(spark, sf_small)
    assert len(plans) > 1 and not any("Join [manager_id" in plan for plan in plans)


def test_partitions_are_written_without_sorting_wide_rows(spark, tmp_path):
    with storage.unsorted_partitions(spark):
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "64"
        spark.range(100).selectExpr("id", "id % 7 gameweek").write.partitionBy("gameweek").parquet(f"{tmp_path}/rows")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0"
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 100


def test_merging_replies_needs_no_join(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, 7, 2, 5, "made up")], "id long, gameweek int, response_id long, fetched_at long, body string")
    monkeypatch.setattr(type(rows), "join", None)
    for _ in range(2):
        storage.merge_latest(rows, f"{tmp_path}/rows", ["id", "gameweek"], ["gameweek"])
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 1
