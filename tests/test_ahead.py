"""Station files, the weather regression, tomorrow's recommendations and the retry of failures."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from moodcast.operators import models, observations, recommend
from moodcast.plans.pipeline import Layout, retry_open_failures
from moodcast.schemas import OBSERVATION_FIELDS, TRACK_FEATURES
from moodcast.sinks.station_files import write_station_days
from moodcast.sources.files import read_station_days


def _line(tm: str, stn: int, **values) -> str:
    return " ".join(str({"tm": tm, "stn": stn, **values}.get(name, "-")) for name, _ in OBSERVATION_FIELDS)


def test_station_files_read_by_header_and_replace_days(spark, scratch):
    # Made-up payload lines: a code with a comma and a quote, a real -9 degrees, another station.
    texts = [_line("202401010600", 108, ta=-9.0, ww='a,"b'), _line("202401012300", 108, ta=1.5),
             _line("202401020000", 108, ta=2), _line("202401010600", 90, ta=3)]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")
    lines = lines.withColumn("fetched_at", F.lit("2024-01-03").cast("timestamp_ntz"))
    obs = observations.observations(lines, exempt=["ta"])
    write_station_days(observations.station_hours(obs, 108, 0, 22), scratch)
    back = read_station_days(spark, scratch)
    assert sorted(back.select("dt", "tm", "ta", "ww").collect()) == [
        ("20240101", "202401010600", -9.0, 'a,"b'), ("20240102", "202401020000", 2.0, None)
    ]
    assert observations.observations(lines).where("tm = '202401010600' AND stn = 108").first()["ta"] is None

    with open(os.path.join(scratch, "weather_raw-20240103.csv"), "w") as out:
        out.write("TA,STN,TM\n4.5,108,202401030100\n")
    write_station_days(observations.station_hours(obs, 108).where("dt = '20240101'"), scratch)
    assert sorted((r["tm"], r["stn"], r["ta"]) for r in read_station_days(spark, scratch).collect()) == [
        ("202401010600", 108, -9.0), ("202401012300", 108, 1.5), ("202401020000", 108, 2.0), ("202401030100", 108, 4.5)
    ]


def test_weather_regression_equals_least_squares(spark):
    rng = np.random.default_rng(5)
    days, profile = [], []
    for i in range(40):
        dt, ta, code = f"202402{i + 1:02d}" if i < 29 else f"202403{i - 28:02d}", float(rng.normal(10, 5)), int(rng.integers(0, 4))
        days += [(1, dt, ta, code), (2, dt, ta, 0)]
        for market in ("a", "dry", *(["few"] if i < 3 else [])):
            profile += [(market, dt, int(rng.integers(60, 200)), 50, int(rng.integers(0, 100))) for _ in range(3)]
        profile.append(("a", dt, None, 1, 1))
    weather = spark.createDataFrame(days, "stn int, dt string, ta_mean double, weather_code int")
    rows = spark.createDataFrame(profile, "market string, dt string, bpm int, danceability int, happiness int")
    markets = spark.createDataFrame([("a", 1), ("few", 1), ("dry", 2), ("none", 9)], "market string, station int")
    got = {(r["market"], r["feature"]): r for r in models.weather_regression(rows, markets, weather).collect()}
    assert len(got) == 9

    inputs = [(1.0, ta, float(code in (2, 3)), float(i)) for i, (_, _, ta, code) in enumerate(d for d in days if d[0] == 1)]
    means = np.array([[p[2] for p in profile if p[0] == "a" and p[1] == d[1] and p[2]] for d in days if d[0] == 1]).mean(axis=1)
    want, rest, *_ = np.linalg.lstsq(np.array(inputs), means, rcond=None)
    fit = got["a", "bpm"]
    assert np.allclose([fit["intercept"], fit["ta_coef"], fit["wet_coef"], fit["trend_coef"]], want)
    assert np.isclose(fit["r2"], 1 - rest[0] / ((means - means.mean()) ** 2).sum())
    constant = got["a", "danceability"]
    assert constant["r2"] is None and np.allclose([constant["intercept"], constant["ta_coef"]], [50, 0])
    for market in ("few", "dry"):
        assert got[market, "bpm"]["intercept"] is None and got[market, "bpm"]["r2"] is None


def test_next_day_groups(spark):
    markets = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("none", 9)], "market string, station int")
    days = spark.createDataFrame([(1, "20240228"), (1, "20240229"), (2, "20231231")], "stn int, dt string")
    # Station 2 has a forecast for another day only.
    forecast = spark.createDataFrame([(1, "20240301", 2, 1), (2, "20231231", 0, 0)],
                                     "stn int, forecast_dt string, weather_code int, temp_code int")
    assert sorted(map(tuple, recommend.next_day_groups(markets, days, forecast).collect())) == [
        ("a", "20240301", 2, 1), ("b", "20240301", 2, 1), ("c", "20240101", None, None)
    ]


def test_each_day_keeps_only_open_failures(spark, scratch):
    out = Layout(os.path.join(scratch, "out"))
    ledger = [("known", "20240101"), ("gone", "20240101"), ("gone", "20240101"), (None, "20240102")]
    spark.createDataFrame(ledger, "track_id string, date string").write.parquet(f"{scratch}/fetch_failures.parquet")
    spark.createDataFrame([("known", 1, 1, 1, None)], TRACK_FEATURES).write.parquet(out.feature_store)

    def left(day: str) -> list:
        rows = spark.read.schema("track_id string, date string, dt string").parquet(out.open_failures)
        return sorted(map(tuple, rows.where(F.col("dt") == day).select("track_id", "date").collect()), key=str)

    retry_open_failures(spark, scratch, out, "20240103")
    assert left("20240103") == [("gone", "20240101"), (None, "20240102")]
    spark.createDataFrame([("gone", 1, 1, 1, None), (None, 1, 1, 1, None)], TRACK_FEATURES).write.mode("append").parquet(out.feature_store)
    retry_open_failures(spark, scratch, out, "20240104")
    assert left("20240104") == [(None, "20240102")] and len(left("20240103")) == 2
