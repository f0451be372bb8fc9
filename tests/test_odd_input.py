"""Odd and hostile input: what is no number, no array or no news must not pass as such."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from moodcast.operators import analytics, charts, observations
from moodcast.operators import weather_context as wx
from moodcast.sources.files import read_chart_csv
from moodcast.sources.recommendation_files import scan_documents

LINES = "line_id long, fetch_id long, station int, dt string, fetched_at timestamp_ntz, line string"
CHART = (
    "row_id long, file_name string, loaded_at timestamp_ntz, line_no int, rank string, uri string, artist_names string, "
    "track_name string, source string, peak_rank string, previous_rank string, days_on_chart string, streams string"
)


def _line(number, day, stn="108", ta="1.0", rn="0.0"):
    """A made-up observation line with a chosen station, temperature and rain."""
    names = [name for name, _ in observations.OBSERVATION_FIELDS]
    values = dict.fromkeys(names, "-9") | {"tm": f"{day}0700", "stn": stn, "ta": ta, "rn": rn}
    return (number, 1, 108, day, datetime(2024, 1, 9), " ".join(values[n] for n in names))


def test_only_plain_numbers_count(spark):
    odd = ["5d", "NaN", "Infinity", "1e999", "2.5", "-3"]
    lines = spark.createDataFrame([_line(i, f"2024010{i}", ta=t, rn=t) for i, t in enumerate(odd, 1)], LINES)
    got = {r.dt: r for r in observations.observations(lines).collect()}
    assert [got[f"2024010{i}"].ta for i in range(1, 7)] == [None, None, None, None, 2.5, -3.0]


def test_lines_are_judged_by_width_and_key(spark):
    rest = " ".join(["1"] * 44)
    # Lines made up for the test.
    good = [f"202401010700 {stn} {rest}" for stn in ("108", "+108", "108.00", "-5", "2147483647", "0000000000108")]
    good += [f" \t202401010700\t108  {rest}\r", f"202401010700 108 {rest[:-1]}\u00a0-"]
    bad = [f"202401010700 {stn} {rest}" for stn in ("-9", "-9.0", "2147483648", "108.5", "1e2", "-")]
    bad += [f"202401010700 108 {rest} 1", f"202401010700 108 {rest[2:]}", f"20240101070 108 {rest}", "x", f"x202401010700 108 {rest}"]
    skipped = [None, "", " \t", f"#202401010700 108 {rest}"]
    rows = [(i, x) for i, x in enumerate(good + bad + skipped)]
    lines = spark.createDataFrame(rows, "line_id int, line string").selectExpr("*", "0 AS fetch_id", "108 AS station", "'20240102' AS dt", "now() AS fetched_at")
    accepted = {r[0] for r in observations.accepted_lines(lines).select("line_id").collect()}
    assert accepted == set(range(len(good)))
    rejected = {r[0] for r in observations.rejected_lines(lines).select("line_id").collect()}
    assert rejected == set(range(len(good), len(good + bad)))
    days = [r[0] for r in lines.orderBy("line_id").select(observations.line_day(F.col("line"), F.col("dt"))).collect()]
    assert days == ["20240101"] * len(good) + ["20240102"] * len(bad) + [None] * len(skipped)


def test_tokens_are_not_cast_again_for_each_use(spark):
    lines = spark.createDataFrame([], "line string")
    plan = observations.parse_fields(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"_toks#\d+\[\d+\]( END)? as double", plan)


def test_one_absurd_value_leaves_other_days_alone(spark):
    lines = [_line(1, "20240101", ta="99999999999999999999"), _line(2, "20240102", ta="4.0"), _line(3, "20240103", stn="99999999999")]
    df = spark.createDataFrame(lines, LINES)
    days = {r.dt: r for r in wx.daily_context(observations.observations(df)).collect()}
    assert set(days) == {"20240101", "20240102"}
    assert days["20240101"].ta_mean == pytest.approx(1e20)
    assert days["20240102"].ta_mean == 4.0
    assert [(r.line_id, r.reason) for r in observations.rejected_lines(df).collect()] == [(3, "key")]


def test_equal_temperatures_have_no_correlation(spark, monkeypatch):
    days = spark.createDataFrame([("kr", 0.1, s, 1) for s in (5, 6, 7)], "market string, ta_mean double, day_streams long, n_streams long")
    monkeypatch.setattr(analytics, "_market_day_weather", lambda *_: days)
    row = analytics.temperature_streams_correlation(None, None, None).first()
    assert (row.n_days, row.pearson) == (3, None)


def test_malformed_recommendation_files_are_reported(spark, scratch):
    import pathlib

    folder = pathlib.Path(scratch, "recommendations", "kr")
    folder.mkdir(parents=True)
    item = '{"track_id": "a", "artist_names": null, "track_name": "b"}'
    contents = [f"[{item}]", "[]", item, '{"error": "x"}', '[{"foo": 1}]', "no json", f"[{item}, 1]"]
    for i, text in enumerate(contents, 1):
        (folder / f"2024-01-0{i}.json").write_text(text)
    rows, unreadable = scan_documents(spark, scratch)
    assert [tuple(r) for r in rows.collect()] == [("kr", "20240101", 1, "a", None, "b")]
    assert sorted(r.file[-7:-5] for r in unreadable.collect()) == ["03", "04", "05", "06", "07"]


def test_chart_csv_columns_go_by_name(spark, scratch):
    import pathlib

    folder = pathlib.Path(scratch, "charts", "kr")
    folder.mkdir(parents=True)
    names = ["uri", "rank", "artist_names", "track_name", "source", "peak_rank", "previous_rank", "days_on_chart", "streams"]
    (folder / "2024-01-01.csv").write_text(",".join(names) + "\nspotify:track:x,1,a,t,s,1,-1,1,10\n")
    row = read_chart_csv(spark, scratch).first()
    assert (row.rank, row.uri, row.line_no) == ("1", "spotify:track:x", 2)


def _load(number, hour, rank, track, day="2024-01-01"):
    return (number, f"charts/kr/{day}.csv", datetime(2024, 1, 2, hour), 2, rank, track, "a", "t", "s", "1", "-1", "1", "10")


def test_clean_chart_keeps_what_is_not_rejected(spark):
    rows = [_load(1, 5, "1", "old"), _load(2, 9, "1", "new"), _load(3, 9, "1\t", "again"), _load(4, 9, "x", "bad"), _load(5, 9, " 2\r", "two")]
    rows[2] = (*rows[2][:3], 3, *rows[2][4:])
    df = spark.createDataFrame(rows, CHART)
    assert {r.track_id for r in charts.clean_chart(df).collect()} == {"new", "two"}
    rejected = charts.reject_days(charts.chart_rejects(df)).withColumn("file_name", F.lit("nowhere"))
    assert {(r.row_id, r.reject_day) for r in rejected.collect()} == {(i, "20240101") for i in (1, 3, 4)}
    assert {r.reject_day for r in charts.reject_days(rejected.drop("reject_day")).collect()} == {"none"}
