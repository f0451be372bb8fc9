"""Writers: re-runs replace only their days, round trips give back what was written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from moodcast.sinks.documents import write_documents
from moodcast.sinks.warehouse import load_days
from moodcast.sources.ledger import LedgerFormatError, read_ledger
from moodcast.sources.recommendation_files import scan_documents

SCHEMA = "market string, track_id string, weather_code int, temp_code int, dt string"


def _read(spark, path):
    return sorted(tuple(r) for r in spark.read.option("basePath", path).parquet(path)
                  .select("market", "track_id", "weather_code", "temp_code", F.col("dt").cast("string")).collect())


def test_warehouse_reload_replaces_days(spark, scratch):
    table = "profile_reload_test"
    rows = spark.createDataFrame([("kr", "a", 1, 2, "20240101"), ("kr", "b", 0, 0, "20240102")], SCHEMA)
    rows.limit(0).write.partitionBy("dt").option("path", os.path.join(scratch, "wh")).format("parquet").saveAsTable(table)
    load_days(spark, rows, table)
    load_days(spark, rows, table, ["20240102"])
    load_days(spark, rows, table)
    got = sorted(tuple(r) for r in spark.table(table).select("market", "track_id", "weather_code", "temp_code", "dt").collect())
    assert got == sorted(tuple(r) for r in rows.collect())
    load_days(spark, rows.where("dt = '20240101'"), table, ["20240102"])
    got = sorted(tuple(r) for r in spark.table(table).select("track_id", "dt").collect())
    assert got == [("a", "20240101")]
    spark.sql(f"DROP TABLE {table}")


def test_documents_round_trip_and_report_bad_files(spark, scratch):
    import json

    items = [{"track_id": "t1", "artist_names": "별빛", "track_name": None}, {"track_id": "t2", "artist_names": "B",
                                                                              "track_name": "Café"}]
    docs = spark.createDataFrame(
        [("kr", "20240105", "recommendations/kr/2024-01-05.json", json.dumps(items, ensure_ascii=False))],
        "market string, dt string, path string, json string",
    )
    write_documents(docs, scratch).collect()
    write_documents(docs, scratch).collect()
    # A damaged document made up for the test.
    with open(os.path.join(scratch, "recommendations", "kr", "2024-01-06.json"), "w") as fh:
        fh.write("{not json")
    rows, bad = scan_documents(spark, scratch)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("kr", "20240105", 1, "t1", "별빛", None), ("kr", "20240105", 2, "t2", "B", "Café")]
    assert [r["file"].endswith("2024-01-06.json") for r in bad.collect()] == [True]
    raw = open(os.path.join(scratch, "recommendations", "kr", "2024-01-05.json"), encoding="utf-8").read()
    assert "별빛" in raw


def test_ledger_reader(spark, scratch):
    assert read_ledger(spark, os.path.join(scratch, "absent")).count() == 0
    good = os.path.join(scratch, "ledger.csv")
    with open(good, "w") as fh:
        fh.write("track_id,date\nt1,20240101\nt1,20240101\n")
    assert read_ledger(spark, good).count() == 2
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("track,day\nt1,20240101\n")
    with pytest.raises(LedgerFormatError):
        read_ledger(spark, bad)


def test_retry_job_stores_recovered_and_keeps_failures(spark, data_dir, scratch):
    from moodcast.operators import features
    from moodcast.plans.retry import retry_failures
    from moodcast.sources.tables import read_table

    root = os.path.join(data_dir, "odd")
    store_path = os.path.join(scratch, "store")
    read_table(spark, root, "track_features").write.parquet(store_path)
    ledger_path = os.path.join(scratch, "ledger.parquet")
    read_table(spark, root, "fetch_failures").write.parquet(ledger_path)
    pages = read_table(spark, root, "track_pages")
    expected = features.remaining_ledger(read_table(spark, root, "fetch_failures"),
                                         read_table(spark, root, "track_features"), pages)
    n = retry_failures(spark, ledger_path, store_path, pages, "parquet")
    assert n == expected.count() > 0
    got = read_ledger(spark, ledger_path)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    store = spark.read.parquet(store_path)
    assert store.count() == store.select("track_id").distinct().count()


def test_a_fully_recovered_ledger_reads_as_empty(spark, scratch):
    from moodcast.plans.retry import retry_failures
    from moodcast.schemas import TRACK_FEATURES, TRACK_PAGES
    from moodcast.sinks.ledger import append_failures

    ledger, store = os.path.join(scratch, "ledger"), os.path.join(scratch, "store")
    spark.createDataFrame([], TRACK_FEATURES).write.parquet(store)
    failures = spark.createDataFrame([("t1", "20240101"), ("t1", "20240102")], "track_id string, date string")
    append_failures(failures, ledger)
    assert read_ledger(spark, ledger).count() == 2
    page = spark.sql("SELECT 1L page_id, 't1' track_id, timestamp_ntz'2024-01-03' fetched_at, 200 status, '<p>' html")
    pages = spark.createDataFrame(page.collect(), TRACK_PAGES)
    assert retry_failures(spark, ledger, store, pages) == 0
    assert read_ledger(spark, ledger).count() == 0
    assert spark.read.parquet(store).count() == 1
    # A later failure starts the ledger anew, without the recovered entries.
    append_failures(failures.limit(1).selectExpr("'t2' AS track_id", "'20240104' AS date"), ledger)
    append_failures(failures.limit(1).selectExpr("'t3' AS track_id", "'20240105' AS date"), ledger)
    assert sorted(map(tuple, read_ledger(spark, ledger).collect())) == [("t2", "20240104"), ("t3", "20240105")]


def test_unreadable_files_are_listed(spark, scratch, caplog):
    from moodcast.sources.recommendation_files import report_unreadable

    report = os.path.join(scratch, "unreadable")
    files = spark.createDataFrame([("a/2024-01-06.json",)], "file string")
    assert report_unreadable(files, report) == 1
    assert "a/2024-01-06.json" in caplog.text
    assert [r[0] for r in spark.read.text(report).collect()] == ["a/2024-01-06.json"]
    assert report_unreadable(files.limit(0), os.path.join(scratch, "none")) == 0


def test_a_station_without_observations_has_no_files(spark, data_dir):
    from moodcast import queries as Q

    assert Q.station_day_files(spark, os.path.join(data_dir, "sf0.001"), station=999).collect() == []


def test_date_spine(spark):
    from moodcast.functions.dates import date_spine

    df = spark.createDataFrame([("20240228", "20240301"), ("20240105", "20240105"), ("20240105", "20240101")],
                               "a string, b string")
    got = [r[0] for r in df.select(date_spine(F.col("a"), F.col("b"))).collect()]
    assert got == [["20240228", "20240229", "20240301"], ["20240105"], []]
