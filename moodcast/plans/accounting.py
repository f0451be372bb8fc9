"""Accounts for every raw row by what the chain has written.

Rows that the chain keeps or quarantines are counted in its own tables, and rows that gave
way to others are counted in the raw ones. The numbers of a source add up to its rows only
if the chain has neither lost nor doubled one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.dates import to_date_key
from moodcast.operators import observations
from moodcast.plans.pipeline import Layout, read_store
from moodcast.sources.tables import read_table


def _total(rows: DataFrame, outcome: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(outcome).alias("outcome"), "n_rows")


def _by_outcome(rows: DataFrame) -> DataFrame:
    return rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def _totals(rows: DataFrame, **outcomes: Column) -> DataFrame:
    """Several outcomes from one pass over ``rows``, each with the sum of its column."""
    sums = [F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(outcome) for outcome, n in outcomes.items()]
    return rows.agg(*sums).unpivot([], list(outcomes), "outcome", "n_rows")


def _lines(spark: SparkSession, raw: str, out: Layout) -> DataFrame:
    lines = read_table(spark, raw, "weather_lines", spread=True)
    # Skipped lines share the one group without a time.
    hours = observations.accepted_lines(lines, skipped=True).groupBy("stn", "tm").agg(F.count(F.lit(1)).alias("n"))
    counted = _totals(
        hours,
        skipped=F.when(F.col("tm").isNull(), F.col("n")),
        superseded=F.when(F.col("tm").isNotNull(), F.col("n") - 1),
    )
    return (
        counted
        .union(_total(spark.read.parquet(out.observation_rejects), "rejected"))
        .union(_total(spark.read.parquet(out.observations), "stored"))
    )


def _chart(spark: SparkSession, raw: str, out: Layout) -> DataFrame:
    rejects = spark.read.parquet(out.chart_rejects).select(F.col("reason").alias("outcome"))
    return _by_outcome(rejects).union(_total(spark.read.parquet(out.chart), "stored"))


def _known(spark: SparkSession, raw: str) -> DataFrame:
    return read_table(spark, raw, "track_features").select("track_id").distinct().withColumn("known", F.lit(True))


def _pages(spark: SparkSession, raw: str, out: Layout) -> DataFrame:
    pages = read_table(spark, raw, "track_pages").select(
        "track_id", F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False)).alias("fetched")
    )
    known = _known(spark, raw)
    tracks = pages.groupBy("track_id").agg(F.count_if(~F.col("fetched")).alias("failed"), F.count_if("fetched").alias("fetched"))
    counted = _totals(
        tracks.join(known, "track_id", "left"),
        failed=F.col("failed"),
        known=F.when(F.col("known"), F.col("fetched")),
        superseded=F.when(F.col("known").isNull() & (F.col("fetched") > 0), F.col("fetched") - 1),
    )
    return counted.union(_total(read_store(spark, out).join(known, "track_id", "left_anti"), "stored"))


def _failures(spark: SparkSession, raw: str, out: Layout, day: str) -> DataFrame:
    ledger = read_table(spark, raw, "fetch_failures")
    left = spark.read.schema("track_id string, date string, dt string").parquet(out.open_failures).where(F.col("dt") == day)
    left = left.select(F.col("track_id").alias("_track"), F.col("date").alias("_date"), F.lit(True).alias("open")).distinct()
    still = F.col("track_id").eqNullSafe(F.col("_track")) & F.col("date").eqNullSafe(F.col("_date"))
    outcome = F.when(F.col("known"), "known").when(F.col("open"), "remaining").otherwise("recovered")
    marked = ledger.join(_known(spark, raw), "track_id", "left").join(left, still, "left")
    return _by_outcome(marked.select(outcome.alias("outcome")))


def _requests(spark: SparkSession, raw: str, out: Layout) -> DataFrame:
    requests = read_table(spark, raw, "rec_requests").select("market", to_date_key(F.col("ds")).alias("dt"))
    answers = spark.read.schema("market string, strategy string, dt string").parquet(out.recommendations).distinct()
    answered = requests.join(answers, ["market", "dt"], "left")
    return _by_outcome(answered.select(F.coalesce("strategy", F.lit("unserved")).alias("outcome")))


def row_outcomes(spark: SparkSession, raw_root: str, out_root: str, day: str) -> DataFrame:
    """``source``, ``outcome`` and ``n_rows`` of a chain over all days, whose retry ran on ``day``."""
    out = Layout(out_root)
    parts = {
        "weather_lines": _lines(spark, raw_root, out),
        "chart_rows": _chart(spark, raw_root, out),
        "track_pages": _pages(spark, raw_root, out),
        "fetch_failures": _failures(spark, raw_root, out, day),
        "rec_requests": _requests(spark, raw_root, out),
    }
    named = [part.select(F.lit(source).alias("source"), "outcome", "n_rows") for source, part in parts.items()]
    return reduce(DataFrame.union, named).where("n_rows > 0")
