"""Whole-chain runs are idempotent, and job plans have the intended shape."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from moodcast import queries as Q
from moodcast.plans.pipeline import backfill, daily_refresh
from moodcast.schemas import RAW_TABLES, TRACK_FEATURES
from moodcast.sources.tables import read_table


def _table(spark, path):
    df = spark.read.option("basePath", path).parquet(path)
    return sorted((tuple(r) for r in df.withColumn("dt", F.col("dt").cast("string")).collect()), key=repr)


def test_backfill_is_idempotent_and_ranges_compose(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    backfill(spark, root, a, "20240101", "20240108")
    backfill(spark, root, a, "20240105", "20240112")
    backfill(spark, root, a, "20240105", "20240112")
    backfill(spark, root, b, "20240101", "20240112")
    for table in ("observations", "day_context", "chart", "profile"):
        assert _table(spark, os.path.join(a, table)) == _table(spark, os.path.join(b, table)), table
    store_a = spark.read.parquet(os.path.join(a, "feature_store"))
    assert store_a.count() == store_a.select("track_id").distinct().count()
    ledger = spark.read.option("header", True).csv(os.path.join(a, "fetch_failures"))
    assert ledger.count() == ledger.distinct().count()


def test_daily_refresh_recommends_what_the_batch_job_does(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    day = Q.recommend_tracks(spark, root).where("strategy = 'nearest'").agg(F.max("dt")).first()[0]
    # Built on the same days, the batch job sees nothing later than the daily run does.
    raw = os.path.join(scratch, "raw")
    until = {"weather_lines": F.col("dt") <= day, "chart_rows": F.regexp_replace("file_name", "[^0-9]", "") <= day}
    for table in RAW_TABLES:
        rows = read_table(spark, root, table)
        rows.where(until.get(table, F.lit(True))).coalesce(1).write.parquet(os.path.join(raw, f"{table}.parquet"))
    out = os.path.join(scratch, "out")
    backfill(spark, raw, out)
    summary = {r["table"]: r["n_rows"] for r in daily_refresh(spark, raw, out, day).collect()}

    # The chain has merged new pages into its store; the batch job gets the same one.
    store = spark.read.schema(TRACK_FEATURES).parquet(os.path.join(out, "feature_store"))
    store.write.mode("overwrite").parquet(os.path.join(raw, "track_features.parquet"))
    columns = ["market", "rank", "track_id", "strategy"]
    written = spark.read.parquet(os.path.join(out, "recommendations")).where(F.col("dt") == day)
    found = sorted(map(tuple, written.select(*columns).collect()))
    assert found == sorted(map(tuple, Q.recommend_tracks(spark, raw).where(F.col("dt") == day).select(*columns).collect()))
    assert len(found) == summary["recommendations"] > 0
    files = [f for _, _, fs in os.walk(os.path.join(out, "documents", "recommendations")) for f in fs if f.endswith(".json")]
    assert len(files) == len({market for market, *_ in found})


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PAIRWISE = ["nearest_tracks_per_context", "zscore_nearest_tracks", "recommend_tracks", "context_has_history",
            "nearest_centroid_context_model", "context_model_holdout_accuracy", "random_fallback_tracks"]


@pytest.mark.parametrize("name", PAIRWISE)
def test_no_cartesian_products(spark, data_dir, name):
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["ingest_observations", "daily_weather_context", "clean_chart", "page_features",
                                  "build_profile", "recommend_tracks", "track_catalog", "refresh_features"])
def test_batch_jobs_stay_in_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(Q.clean_chart(spark, root))
    assert "peak_rank" not in plan.split("ReadSchema")[1].split("\n")[0]
    plan = _plan(Q.page_features(spark, root))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)" in plan or "EqualTo(status,200)" in plan
    plan = _plan(Q.daily_weather_context(spark, root))
    assert "ReadSchema: struct<line_id:bigint,fetched_at:timestamp_ntz,line:string>" in plan


def test_one_day_reads_only_files_that_hold_it(spark, data_dir, scratch):
    from moodcast.operators import observations
    from moodcast.sources.day_index import rows_of_days

    root, raw = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "raw folder")
    for table in ("track_features", "track_pages", "markets", "chart_rows"):
        read_table(spark, root, table).write.parquet(os.path.join(raw, f"{table}.parquet"))
    lines = read_table(spark, root, "weather_lines").where("dt < '20240111'")
    path = os.path.join(raw, "weather_lines.parquet")
    lines.repartition(10, "dt").write.parquet(path)
    # An observation of the 5th that arrived with a request for the 9th.
    moved = lines.where("dt = '20240105' AND line LIKE '202401050700%'").limit(1)
    moved.withColumn("dt", F.lit("20240109")).withColumn("line_id", F.lit(10**9)).write.mode("append").parquet(path)

    rows, day = read_table(spark, raw, "weather_lines"), observations.line_day(F.col("line"), F.col("dt"))
    for _ in range(2):  # the second time from the index alone
        found = rows_of_days(rows, day, os.path.join(scratch, "index"), "20240105", "20240105")
        assert 1 < len(found.inputFiles()) < len(rows.inputFiles())
        assert found.where("line_id = 1000000000").count() == 1
    backfill(spark, raw, os.path.join(scratch, "out"), "20240105", "20240105")
    expected = observations.observations(rows).where("dt = '20240105'")
    written = spark.read.parquet(os.path.join(scratch, "out", "observations"))
    assert sorted(r[0] for r in written.select("line_id").collect()) == sorted(r[0] for r in expected.select("line_id").collect())
