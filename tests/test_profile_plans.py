"""Profiles and their reports on odd rows, and how much of their inputs they move."""

from __future__ import annotations

import os

from moodcast import queries as Q
from moodcast.operators.analytics import artist_context_lift
from moodcast.operators.profile import build_profile

CHART = "market string, dt string, rank int, track_id string, artist_names string, track_name string, days_on_chart int, streams bigint"


def test_weather_joins_by_station_with_nulls_and_repeats(spark):
    chart = spark.createDataFrame([(m, "20240101", 1, "t", "a", "n", 1, 5) for m in ("kr", "twin", "far", "none", "new")], CHART)
    store = spark.createDataFrame([], "track_id string, bpm bigint, danceability bigint, happiness bigint")
    markets = spark.createDataFrame([("kr", 108), ("twin", 108), ("far", 7), ("none", None)], "market string, station int")
    days = [(108, "20240101", 1, 2), (108, "20240101", 3, 2), (None, "20240101", 0, 0), (9, "20240101", 0, 0)]
    days = spark.createDataFrame(days, "stn int, dt string, weather_code int, temp_code int")
    rows = build_profile(chart, store, markets, days).select("market", "weather_code", "temp_code").collect()
    assert sorted(map(tuple, rows), key=repr) == [
        ("far", None, None), ("kr", 1, 2), ("kr", 3, 2), ("new", None, None), ("none", None, None), ("twin", 1, 2), ("twin", 3, 2),
    ]


def test_other_stations_go_before_lines_are_grouped(spark, data_dir):
    plan = Q.build_profile(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # Deeper steps come later in the text.
    assert "Join LeftSemi" in plan.split("max(struct(fetched_at")[1]


def _profile_rows():
    rows = [("kr", 1, 2, "a")] * 3 + [("kr", 3, 2, "a"), ("kr", 1, 2, "b"), ("us", 1, 2, "a"), ("us", 1, 2, "a")]
    return rows + [("kr", None, 2, "a"), ("kr", 1, None, "a"), ("kr", 1, 2, None), (None, 1, 2, "a"), (None, 1, 2, "a")]


def test_lift_counts_a_profile_once(spark, scratch):
    path = os.path.join(scratch, "profile")
    schema = "market string, weather_code int, temp_code int, artist_names string"
    spark.createDataFrame(_profile_rows(), schema).coalesce(1).write.parquet(path)
    lift = artist_context_lift(spark.read.schema(schema).parquet(path), min_rows=2)
    assert sorted(map(tuple, lift.collect())) == [
        ("kr", 1, 2, "a", 3, 4, 4, (3 / 4) / (4 / 5)), ("kr", 3, 2, "a", 1, 1, 4, 1 / (4 / 5)), ("us", 1, 2, "a", 2, 2, 2, 1.0),
    ]
    final = lift._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1
