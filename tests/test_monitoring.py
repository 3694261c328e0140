"""Weekly figures of a fitted model on new ratings."""

import datetime as dt
import math

import pytest

from halfstar.operators.monitoring import weekly_model_health

SCHEMA = "at string, rating double, prediction double"


def health(spark, rows, learned):
    scored = spark.createDataFrame(rows, SCHEMA).selectExpr("cast(at as timestamp) as rated_at", "rating", "prediction")
    found = weekly_model_health(scored, spark.createDataFrame([(x,) for x in learned], "rating double"))
    return {r["week_start"]: tuple(r)[1:] for r in found.collect()}


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_weeks_errors_and_drift(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = health(spark, [("2024-01-07T23:59:59.9Z", 4.0, 3.0), ("2024-01-08T00:00:00Z", 5.0, None),
                               ("2024-01-01T00:00:00Z", 2.0, 4.0), (None, 3.0, 3.0), ("1969-12-28T12:00:00Z", 3.0, 3.5)],
                       [4.0, 4.0, 3.0, 1.0, None])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {dt.date(2024, 1, 1): (2, 2, math.sqrt(2.5), -0.5, 0.5), dt.date(2024, 1, 8): (1, 0, None, None, 1.0),
                     None: (1, 1, 0.0, 0.0, 0.75), dt.date(1969, 12, 22): (1, 1, 0.5, -0.5, 0.75)}


def test_nothing_learned_and_no_events(spark):
    assert health(spark, [("2024-01-03T00:00:00Z", 4.0, None)], [None]) == {dt.date(2024, 1, 1): (1, 0, None, None, None)}
    assert health(spark, [], [4.0]) == {}
