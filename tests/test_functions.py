"""Column functions: reply classification, metric parsing and schema strings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchday.functions.json_shape import with_reason
from matchday.operators.decode import object_fields, parse_metric, squad_void


def test_reasons_for_each_feed(spark):
    # Made-up bodies for the test: good, cut off, wrong shape and error pages.
    rows = [
        ("picks", 200, '{"picks": []}', None),
        ("picks", 200, '  {"picks": null}', None),
        ("picks", 200, '{"active_chip":null,"picks":[{"element":1', "not_json"),
        ("picks", 200, '[1, 2]', "shape"),
        ("picks", 200, 'null', "shape"),
        ("picks", 404, '{"detail": "Not found."}', "status"),
        ("picks", None, None, "status"),
        ("fixtures", 200, '[]', None),
        ("fixtures", 200, '{"detail": "x"}', "shape"),
        ("fixtures", 503, '<html>', "status"),
        ("fixtures", 200, '<html>', "not_json"),
        ("live", 200, '{"elements": []}', None),
        ("live", 200, '{"elements": null}', "shape"),
        ("live", 200, '{"detail": "Refresh"}', "shape"),
        ("live", 200, None, "not_json"),
        ("bootstrap", 200, '{"elements": [], "teams": []}', None),
        ("bootstrap", 200, '{"elements": []}', "shape"),
        ("bootstrap", 200, '{"elements": [], "teams": {}}', "shape"),
    ]
    df = spark.createDataFrame(rows, "feed STRING, status INT, body STRING, expected STRING")
    for feed in ("picks", "fixtures", "live", "bootstrap"):
        got = with_reason(df.where(F.col("feed") == feed), feed).collect()
        for r in got:
            assert r.reason == r.expected, (feed, r.body, r.reason)
            assert r.usable == (r.expected is None)


def test_metric_parsing(spark):
    df = spark.createDataFrame([("1.5",), ("",), (None,), ("-0.25",)], "v STRING")
    got = [r.x for r in df.select(parse_metric(F.col("v"), "influence").alias("x")).collect()]
    assert got == [1.5, None, None, -0.25]
    bad = spark.createDataFrame([("abc",)], "v STRING").select(parse_metric(F.col("v"), "threat"))
    with pytest.raises(Exception, match="threat is not a number"):
        bad.collect()


def test_squad_void_rules(spark):
    schema = ("picks ARRAY<STRUCT<element: BIGINT, position: INT, multiplier: INT,"
              " is_captain: BOOLEAN, is_vice_captain: BOOLEAN>>")
    rows = [([(1, 1, 2, True, False), (2, 2, 1, False, True)],),
            ([(1, 1, None, True, False)],), ([],), (None,)]
    df = spark.createDataFrame(rows, schema)
    assert [r.v for r in df.select(squad_void(F.col("picks")).alias("v")).collect()] == \
        [False, True, True, True]


def test_object_fields_handles_nesting_and_quotes():
    s = "OBJECT<a: BIGINT, `b, c`: STRING, d: OBJECT<x: DECIMAL(3,1), y: ARRAY<BIGINT>>, e: VOID>"
    assert object_fields(s) == [("a", "BIGINT"), ("b, c", "STRING"),
                                ("d", "OBJECT<x: DECIMAL(3,1), y: ARRAY<BIGINT>>"), ("e", "VOID")]


def test_metrics_take_plain_decimals_only(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    from matchday.operators.decode import parse_metric

    good = spark.createDataFrame([("1.5",), ("-2",), ("",), (None,)], "v string")
    assert [r[0] for r in good.select(parse_metric(F.col("v"), "threat")).collect()] == [1.5, -2.0, None, None]
    for junk in ("NaN", "Infinity", "12d"):
        with pytest.raises(PySparkException):
            spark.createDataFrame([(junk,)], "v string").select(parse_metric(F.col("v"), "threat")).collect()
