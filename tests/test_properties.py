"""Properties of the summary: row counts, mirroring, backfill unions, partitioning."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from matchday.operators import decode, schedule
from matchday.plans import feeds, season
from matchday.sources import landing


def _rows(df):
    rows = [tuple(r) for r in df.select(*sorted(df.columns)).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_summary_has_one_row_per_statistics_row(spark, sf_small):
    stats = feeds.live_stats(spark, sf_small)
    summary = feeds.gw_summary(spark, sf_small)
    assert summary.count() == stats.count()
    assert summary.select("gameweek", "id").distinct().count() == summary.count()


def test_mirroring_doubles_the_fixtures(spark, sf_small):
    fixtures = decode.fixtures_feed(spark, sf_small)
    mirrored = schedule.mirror(fixtures)
    assert mirrored.count() == 2 * fixtures.count()
    assert mirrored.groupBy("event", "fixture_pos").count().where("count <> 2").count() == 0


def test_one_run_equals_single_gameweek_runs(spark, sf_small):
    together = season.summary(spark, sf_small, gameweeks=[4, 9, 17])
    apart = [season.summary(spark, sf_small, gameweeks=[g]) for g in (4, 9, 17)]
    # Runs of early gameweeks lack keys that only later gameweeks send.
    union = (apart[0].unionByName(apart[1], allowMissingColumns=True)
             .unionByName(apart[2], allowMissingColumns=True))
    assert _rows(together) == _rows(union.select(*together.columns))


def test_repartitioned_landing_changes_nothing(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="matchday-split-")
    for table in landing.FEED_TABLES.values():
        raw = landing.read_table(spark, sf_small, table)
        raw.repartition(7, F.col("response_id")).write.mode("overwrite").parquet(
            f"{folder}/{table}.parquet")
    assert _rows(feeds.gw_summary(spark, folder)) == _rows(feeds.gw_summary(spark, sf_small))
