"""Stored summary partitions, backfills, restarts, publishing and merging."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchday.plans import ops, season
from matchday.sources import storage


def _rows(df):
    rows = [tuple(r) for r in df.select(*sorted(df.columns)).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="matchday-test-")


def test_backfill_replaces_only_selected_partitions(spark, sf_small, root):
    season.run_summary(spark, sf_small, root, 2026, gameweeks=list(range(1, 11)))
    path = season.summary_path(root, 2026)
    before = storage.read_dataset(spark, path).where("gameweek not in (5, 6)").checkpoint()
    spoiled = (spark.read.parquet(path).where("gameweek = 5")
               .withColumn("total_points", F.lit(-99).cast("bigint")).checkpoint())
    spoiled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("gameweek").parquet(path)
    after = season.backfill(spark, sf_small, root, 2026, [5, 6])
    assert after.where("total_points = -99").count() == 0
    assert _rows(after.where("gameweek not in (5, 6)")) == _rows(before)
    expected = season.summary(spark, sf_small, gameweeks=[5, 6])
    assert _rows(after.where("gameweek in (5, 6)").select(*expected.columns)) == _rows(expected)
    after_rows = _rows(after)
    again = season.backfill(spark, sf_small, root, 2026, [5, 6])
    assert _rows(again) == after_rows


def test_unplayed_gameweek_keeps_stored_partition(spark, sf_small, root):
    season.run_summary(spark, sf_small, root, 2026, gameweeks=[3])
    path = season.summary_path(root, 2026)
    n = spark.read.parquet(path).count()
    written = season.run_summary(spark, sf_small, root, 2026, gameweeks=[35])
    assert written == []
    assert spark.read.parquet(path).count() == n


def test_resume_rewrites_partial_partition_and_is_idempotent(spark, sf_small, root):
    season.run_summary(spark, sf_small, root, 2026, gameweeks=[1, 2])
    path = season.summary_path(root, 2026)
    partial = season.summary(spark, sf_small, gameweeks=[3]).where("id % 2 = 0")
    partial.write.mode("append").partitionBy("gameweek").parquet(path)
    redone = season.resume_summary(spark, sf_small, root, 2026, [1, 2, 3, 4])
    assert redone == [3, 4]
    full = season.summary(spark, sf_small, gameweeks=[1, 2, 3, 4])
    stored = storage.read_dataset(spark, path).select(*full.columns)
    assert _rows(stored) == _rows(full)
    assert season.resume_summary(spark, sf_small, root, 2026, [1, 2, 3, 4]) == []


def test_publish_truncates_and_merge_replaces_gameweeks(spark, sf_small, root):
    season.run_summary(spark, sf_small, root, 2026, gameweeks=[10, 11, 12, 13])
    table = "test_2026_gw_summary"
    location = f"{root}/tables/{table}"
    storage.publish_table(spark.range(3).select(F.col("id"), F.lit(1).alias("gameweek")),
                          table, location)
    published = season.publish_season(spark, root, 2026, table, location)
    stored = storage.read_dataset(spark, season.summary_path(root, 2026))
    assert published.count() == stored.count()
    assert "clearances_blocks_interceptions" in published.columns
    published_kept = _rows(published.where("gameweek in (10, 13)"))
    changed = (season.summary(spark, sf_small, gameweeks=[11, 12])
               .withColumn("full_name", F.upper("full_name")).where("id % 3 <> 0"))
    merged = season.merge_into_season(spark, changed, [11, 12], 2026, table)
    assert _rows(merged.where("gameweek in (11, 12)").select(*changed.columns)) == _rows(changed)
    assert _rows(merged.where("gameweek in (10, 13)")) == published_kept
    merged_rows = _rows(merged)
    again = season.merge_into_season(spark, changed, [11, 12], 2026, table)
    assert _rows(again) == merged_rows


def test_partition_read_prunes_to_one_gameweek(spark, sf_small, root):
    season.run_summary(spark, sf_small, root, 2026, gameweeks=[16, 17])
    part = ops.summary_partition(spark, root, 2026, 17)
    assert part.inputFiles() and all("/gameweek=17/" in f for f in part.inputFiles())
    expected = season.summary(spark, sf_small, gameweeks=[17])
    assert part.columns == expected.columns
    assert _rows(part) == _rows(expected)


def test_current_reply_store_is_order_independent(spark, sf_small, root):
    from matchday.sources import landing
    first, second = f"{root}/a", f"{root}/b"
    picks = landing.read_feed(spark, sf_small, "picks")
    early = picks.where(F.col("fetched_at") < "2026-12-01")
    late = picks.where(F.col("fetched_at") >= "2026-12-01")
    for batch in (early, late, early):
        ops.merge_replies(spark, first, batch, "picks")
    for batch in (late, early):
        ops.merge_replies(spark, second, batch, "picks")
    a, b = ops.read_store(spark, first), ops.read_store(spark, second)
    assert _rows(a) == _rows(b)
    assert a.count() == a.select("gameweek", "manager_id").distinct().count()


def test_merges_only_append_later_rows(spark, tmp_path):
    # Made-up replies: an empty first batch, one row twice, a later one, then an older one and a key with nulls.
    schema, path = "id long, gameweek int, response_id long, fetched_at long", f"{tmp_path}/points"
    for batch in ([], [(1, 7, 2, 5)], [(1, 7, 2, 5)], [(1, 7, 3, 5)], [(1, 7, 9, 4), (None, None, 1, 1)]):
        before = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
        storage.merge_latest(spark.createDataFrame(batch, schema), path, ["id", "gameweek"], ["gameweek"])
        assert before.items() <= {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}.items()
    assert spark.read.parquet(path).count() == 3
    latest = storage.read_latest(spark, path, schema, ["id", "gameweek"])
    assert {tuple(r) for r in latest.select("id", "gameweek", "response_id", "fetched_at").collect()} == {(1, 7, 3, 5), (None, None, 1, 1)}


def _week(spark, gameweek, goals, **more):
    """One made-up summary row; ``goals`` is a SQL literal."""
    columns = ", ".join([f"{v} AS {k}" for k, v in more.items()] + [f"{goals} AS goals"])
    return spark.sql(f"SELECT 1L AS id, {gameweek} AS gameweek, {columns}")


def test_partitions_of_separate_runs_merge(spark, root):
    path = season.summary_path(root, 2026)
    unknown = F.lit(None).cast("string").alias("goals", metadata={storage.ALWAYS_NULL: True})
    storage.write_gameweeks(spark.range(1).select("id", F.lit(1).alias("gameweek"), unknown), path, [1])
    storage.write_gameweeks(_week(spark, 2, "4L"), path, [2])
    storage.write_gameweeks(_week(spark, 3, "1.5D", saves="7L"), path, [3])
    merged = season.read_summary(spark, root, 2026).orderBy("gameweek")
    assert [(r.gameweek, r.goals, r.saves) for r in merged.collect()] == [(1, None, None), (2, 4.0, None), (3, 1.5, 7)]
    table = season.publish_season(spark, root, 2026, "test_merged_weeks", f"{root}/tables/merged")
    assert table.agg(F.sum("goals")).first()[0] == 5.5


def test_columns_come_from_the_notes(spark, root):
    path = season.summary_path(root, 2026)
    unknown = F.lit(None).cast("string").alias("goals", metadata={storage.ALWAYS_NULL: True})
    storage.write_gameweeks(spark.range(1).select("id", F.lit(1).alias("gameweek"), unknown), path, [1])
    assert storage.read_dataset(spark, path).dtypes == [("id", "bigint"), ("goals", "string"), ("gameweek", "int")]
    storage.write_gameweeks(_week(spark, 2, "4L", saves="7L"), path, [2])
    assert season.read_summary(spark, root, 2026).dtypes == [
        ("id", "bigint"), ("gameweek", "int"), ("saves", "bigint"), ("goals", "bigint")]
    assert season.read_summary(spark, root, 2026, 1).dtypes == [("id", "bigint"), ("gameweek", "int"), ("goals", "bigint")]
    # A partition that someone else wrote has no notes; its file tells the columns.
    _week(spark, 3, "5L").write.mode("append").partitionBy("gameweek").parquet(path)
    assert sorted(r.goals or 0 for r in season.read_summary(spark, root, 2026).collect()) == [0, 4, 5]


def test_resume_rebuilds_replaced_and_deleted_partitions(spark, sf_small, root):
    season.run_summary(spark, sf_small, root, 2026, gameweeks=[1, 2])
    path = season.summary_path(root, 2026)
    half = spark.read.parquet(path).where("gameweek = 1 and id % 2 = 0").checkpoint()
    half.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("gameweek").parquet(path)
    storage.log_write(spark, path, "started", {2: None})
    assert season.resume_summary(spark, sf_small, root, 2026, [1, 2]) == [1, 2]
    shutil.move(f"{path}/gameweek=2", f"{root}/moved")
    assert season.resume_summary(spark, sf_small, root, 2026, [1, 2]) == [2]
    assert season.resume_summary(spark, sf_small, root, 2026, []) == []
    full = season.summary(spark, sf_small, gameweeks=[1, 2])
    assert _rows(season.read_summary(spark, root, 2026)) == _rows(full)


def test_table_merge_adds_columns_and_refuses_lossy_values(spark, root):
    storage.publish_table(_week(spark, 1, "4L"), "test_grown_table", f"{root}/tables/grown")
    storage.replace_table_gameweeks(spark, _week(spark, 2, "5L", saves="7L"), "test_grown_table", [2])
    rows = spark.table("test_grown_table").orderBy("gameweek").collect()
    assert [(r.gameweek, r.goals, r.saves) for r in rows] == [(1, 4, None), (2, 5, 7)]
    with pytest.raises(Exception, match="publish the season again"):
        storage.replace_table_gameweeks(spark, _week(spark, 2, "1.5D"), "test_grown_table", [2])
