"""Column functions on small hand-built rows, edge cases included."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodcast.functions import (
    is_valid_yyyymmdd,
    safe_bigint,
    temp_code,
    to_date_key,
    track_id_from_uri,
    weather_code,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_weather_code_rules_and_nulls(spark):
    rows = [
        (1.0, None, 2.0, None, 10),    # snow with rain
        (None, None, None, 0.5, 10),   # rain with full cloud
        (None, None, None, None, 5),   # cloud 5
        (None, None, None, None, 4),   # cloud 4
        (None, None, None, None, None),  # all missing
        (None, None, 1.0, None, None),  # recent rain, no daily total
        (0.0, 0.0, 0.0, 0.0, 0),
    ]
    schema = "sd_day double, sd_hr3 double, rn double, rn_day double, ca_tot int"
    cols = [F.col(c) for c in ["sd_day", "sd_hr3", "rn", "rn_day", "ca_tot"]]
    assert _one(spark, rows, schema, weather_code(*cols)) == [3, 2, 1, 0, 0, 2, 0]
    strict = weather_code(*cols, rn_requires_rn_day=True)
    assert _one(spark, rows, schema, strict) == [3, 2, 1, 0, 0, 0, 0]


def test_temp_code_bands_are_closed_on_the_right(spark):
    temps = [(0.0,), (0.1,), (10.0,), (15.0,), (20.0,), (25.0,), (25.1,), (-3.0,), (None,)]
    assert _one(spark, temps, "ta double", temp_code(F.col("ta"))) == [0, 1, 1, 2, 3, 4, 5, 0, None]


def test_safe_bigint(spark):
    vals = [(" 120 ",), ("+7",), ("120.5",), ("N/A",), ("",), (None,), ("-3",), ("12.0",)]
    assert _one(spark, vals, "s string", safe_bigint(F.col("s"))) == [120, 7, None, None, None, None, -3, None]


def test_track_id_from_uri(spark):
    vals = [("spotify:track:abc",), ("abc",), ("x spotify:track:abc",), ("",), (None,)]
    got = _one(spark, vals, "u string", track_id_from_uri(F.col("u")))
    assert got == ["abc", "abc", "x spotify:track:abc", None, None]


def test_date_keys(spark):
    vals = [("2024-02-29",), ("20240229",), ("2023-02-29",), ("2024-2-3",), ("20241301",), (None,)]
    assert _one(spark, vals, "d string", to_date_key(F.col("d"))) == ["20240229", "20240229", None, None, None, None]
    assert _one(spark, vals, "d string", is_valid_yyyymmdd(F.col("d"))) == [False, True, False, False, False, False]


# A page made up for the test, shaped like a fetched track page.
PAGE = (
    '<html><body><br><div><h3>122</h3><span>BPM</span></div>'
    '<div class="c _1MCwQ"><div class="ant-progress"><span class="ant-progress-text" title=" 68 ">68</span></div>'
    '<span>DANCEABILITY</span></div>'
    '<div class="c _1MCwQ"><div class="ant-progress"><span class="ant-progress-text" title="N/A">-</span></div>'
    '<span>Happiness</span></div>'
    '<div class="c _1MCwQ"><div class="ant-progress"><span class="ant-progress-text" title="40">40</span></div>'
    '<span>energy</span></div></body></html>'
)
