"""What became of every raw row, on rows made up for the tests."""

from __future__ import annotations

import os

from moodcast.plans.accounting import row_outcomes

VALUES = " ".join(["1"] * 44)
LINES = [None, "", "# note 108", "odd line", *[f"202401010700 108 {VALUES}"] * 3, f"202401010800 108 {VALUES}"]
PAGES = [("old", 200, "x"), ("old", 200, "y"), ("old", 404, None), *[("new", 200, "x")] * 3, ("new", 200, None),
         (None, 200, "x"), (None, 200, "y"), (None, None, "z")]
FAILED = [("old", "20240101"), ("old", "20240101"), ("lost", "20240101"), ("lost", "20240101"), ("lost", "20240102"),
          (None, "20240101")]


def _outcomes(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    tables = {
        "raw/weather_lines.parquet": ([(x,) for x in LINES], "line string"),
        "raw/track_pages.parquet": (PAGES, "track_id string, status int, html string"),
        "raw/track_features.parquet": ([("old",), ("old",)], "track_id string"),
        "raw/fetch_failures.parquet": (FAILED, "track_id string, date string"),
        "raw/rec_requests.parquet": ([("kr", "2024-01-01"), ("kr", "2024-01-02")], "market string, ds string"),
        "out/observations": ([(1,), (2,)], "line_id bigint"),
        "out/observation_rejects": ([(3,)], "line_id bigint"),
        "out/chart": ([(1,)], "rank int"),
        "out/chart_rejects": ([("rank",)], "reason string"),
        "out/feature_store": ([("old",), ("new",), (None,)], "track_id string"),
        "out/open_failures": ([("lost", "20240101", "all"), ("lost", "20240101", "all"), (None, "20240101", "all"),
                               ("lost", "20240102", "20240102")], "track_id string, date string, dt string"),
        "out/recommendations": ([("kr", "nearest", "20240101")] * 3, "market string, strategy string, dt string"),
    }
    for path, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch, path))
    return row_outcomes(spark, raw, out, "all")


def test_every_row_has_one_outcome_with_nulls_and_repeats(spark, scratch):
    rows = _outcomes(spark, scratch).collect()
    assert len({r[:2] for r in rows}) == len(rows)
    assert {r[:2]: r[2] for r in rows} == {
        ("weather_lines", "skipped"): 3, ("weather_lines", "rejected"): 1,
        ("weather_lines", "stored"): 2, ("weather_lines", "superseded"): 2,
        ("chart_rows", "rank"): 1, ("chart_rows", "stored"): 1,
        ("track_pages", "failed"): 3, ("track_pages", "known"): 2,
        ("track_pages", "stored"): 2, ("track_pages", "superseded"): 3,
        ("fetch_failures", "known"): 2, ("fetch_failures", "remaining"): 3, ("fetch_failures", "recovered"): 1,
        ("rec_requests", "nearest"): 1, ("rec_requests", "unserved"): 1,
    }


def test_raw_rows_are_counted_in_one_pass(spark, scratch):
    leaves = _outcomes(spark, scratch)._jdf.queryExecution().sparkPlan().collectLeaves().mkString("\n")
    for table in ("weather_lines", "track_pages", "fetch_failures"):
        assert leaves.count(f"{table}.parquet") == 1, table
