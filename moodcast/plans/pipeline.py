"""Whole-chain jobs: rebuild a range of days, or run one day's refresh.

Each stage writes its table under an output root and the next stage reads that
table back, so a failure late in the chain never recomputes the early stages
and lineage stays short. Every write replaces only the days of the run, so a run
can be repeated, and overlapping ranges never duplicate rows.

Output layout under ``out_root``::

    observations/dt=...            typed observations
    observation_rejects/dt=...     quarantined payload lines
    day_context/dt=...             weather context per station-day
    chart/dt=...                   cleaned chart
    chart_rejects/reject_day=...   quarantined chart rows
    feature_store/                 the feature store (append-only)
    fetch_failures/                failures of this chain's own fetches (CSV)
    open_failures/dt=...           what is left of all failures after the day's retry
    profile/dt=.../weather_code=.../temp_code=...
    recommendations/dt=...         recommendation rows
    file_days/<raw table>          which days each raw file holds
    documents/recommendations/<market>/<YYYY-MM-DD>.json
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.dates import is_valid_yyyymmdd, to_date_key
from moodcast.operators import charts, features, observations, profile, recommend
from moodcast.operators import weather_context as wx
from moodcast.schemas import TRACK_FEATURES
from moodcast.session import ensure_checkpoint_dir
from moodcast.sinks.documents import write_documents
from moodcast.sinks.ledger import append_failures
from moodcast.sinks.partitioned import replace_days, replace_partitions
from moodcast.sources.day_index import days_of_files, rows_of_days
from moodcast.sources.ledger import read_ledger
from moodcast.sources.tables import dealt_out, read_table


@dataclass(frozen=True)
class Layout:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _within(day: Column, start: str | None, end: str | None) -> Column:
    """Whether a day lies in the range; without bounds every row does, also one without a day."""
    return F.lit(True) if start is None else day.between(start, end)


def _days_between(start: str, end: str) -> list[str]:
    from datetime import datetime, timedelta

    a, b = datetime.strptime(start, "%Y%m%d"), datetime.strptime(end, "%Y%m%d")
    return [(a + timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]


def _read_back(spark: SparkSession, path: str, template: DataFrame) -> DataFrame:
    return spark.read.schema(template.schema).option("basePath", path).parquet(path)


def _read_dt(spark: SparkSession, path: str, schema) -> DataFrame:
    """A day-partitioned table with ``dt`` kept as text, also while it has no rows yet."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_store(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.schema(TRACK_FEATURES).parquet(layout.feature_store)


def _raw_rows(spark: SparkSession, raw_root: str, name: str, out: Layout, start: str | None, end: str | None) -> DataFrame:
    """A raw table; with a range of days, only the files that hold one of them."""
    rows = read_table(spark, raw_root, name)
    if start is None:
        return rows
    return rows_of_days(rows, _raw_day(name), f"{out.file_days}/{name}", start, end)


def _raw_day(name: str) -> Column:
    return observations.line_day(F.col("line"), F.col("dt")) if name == "weather_lines" else charts.file_day()


def raw_span(spark: SparkSession, raw_root: str, out_root: str) -> tuple[str, str]:
    """First and last day that any weather line or chart file belongs to, usable or not.

    They come from the index of the raw files, which a run over a range of days needs as well.
    """
    out = Layout(out_root)
    lines, chart = (
        days_of_files(read_table(spark, raw_root, name), _raw_day(name), f"{out.file_days}/{name}").select("day")
        for name in ("weather_lines", "chart_rows")
    )
    days = lines.union(chart).where(F.try_to_date("day", "yyyyMMdd").isNotNull())
    span = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).first()
    return span["a"], span["b"]


def backfill(spark: SparkSession, raw_root: str, out_root: str, start: str | None = None,
             end: str | None = None) -> DataFrame:
    """Rebuilds observations, day contexts, chart, features and profile for ``start``..``end``.

    Days are ``YYYYMMDD``, both inclusive; without them all days are built. Rejected rows
    that name no valid day are quarantined whatever the range. Returns rows per table and
    day as written, read back from the tables.
    """
    ensure_checkpoint_dir(spark)
    out = Layout(out_root)
    in_range = _within(F.col("dt"), start, end)

    # Weather: typed observations and their rejects, then day contexts.
    lines = dealt_out(_raw_rows(spark, raw_root, "weather_lines", out, start, end))
    # The cheap test of the day goes first, so a run over few days examines few lines.
    obs = observations.observations(lines.where(_within(observations.leading_day(F.col("line")), start, end)))
    replace_partitions(obs, out.observations)
    asked = lines.where(in_range | ~is_valid_yyyymmdd(F.col("dt")))
    replace_partitions(observations.rejected_lines(asked), out.observation_rejects)
    obs_back = _read_back(spark, out.observations, obs).where(in_range)
    day_ctx = wx.daily_context(obs_back)
    replace_partitions(day_ctx, out.day_context)

    # Chart: the latest load of each file, and the quarantined rows.
    raw_chart = _raw_rows(spark, raw_root, "chart_rows", out, start, end)
    chart = charts.clean_chart(raw_chart).where(in_range)
    replace_partitions(chart, out.chart)
    rejects = charts.reject_days(charts.chart_rejects(raw_chart))
    replace_partitions(
        rejects.where(_within(F.col("reject_day"), start, end) | (F.col("reject_day") == "none")),
        out.chart_rejects,
        ["reject_day"],
    )
    chart_back = _read_back(spark, out.chart, chart).where(in_range)

    # Features: seed the store once, then append records for new tracks only. Charted
    # tracks that no page has shown yet are failures, to be tried again later.
    if not _exists(spark, out.feature_store):
        read_table(spark, raw_root, "track_features").write.parquet(out.feature_store)
    store = read_store(spark, out)
    pages = read_table(spark, raw_root, "track_pages", spread=True)
    features.new_store_records(store, pages).checkpoint(eager=True).write.mode("append").parquet(out.feature_store)
    ledger = read_ledger(spark, out.fetch_failures)
    missing = features.tracks_missing_features(chart_back, read_store(spark, out))
    failed = missing.select("track_id", F.col("last_dt").alias("date")).join(ledger, ["track_id", "date"], "left_anti")
    append_failures(failed, out.fetch_failures)

    # Profile: fresh chart rows with features and context, whole days replaced.
    if start is None:
        days = [r[0] for r in chart_back.select("dt").distinct().collect()]
    else:
        days = _days_between(start, end)
    prof = profile.build_profile(
        chart_back, read_store(spark, out), read_table(spark, raw_root, "markets"),
        _read_back(spark, out.day_context, day_ctx).where(in_range),
    )
    replace_days(prof, out.profile, days, ["weather_code", "temp_code"])
    return written_summary(spark, out, start, end)


def retry_open_failures(spark: SparkSession, raw_root: str, out: Layout, day: str) -> None:
    """Checks all known failures against the store, and keeps those still open as the day's ledger.

    Known are the failures of the raw ledger and those of this chain. Fetched pages are in
    the store by now, so a track missing there has failed again. Each day has a ledger of
    its own, and none when nothing is open.
    """
    known = read_table(spark, raw_root, "fetch_failures").unionByName(read_ledger(spark, out.fetch_failures))
    left = known.distinct().join(read_store(spark, out).select("track_id"), "track_id", "left_anti")
    replace_days(left.withColumn("dt", F.lit(day)), out.open_failures, [day])


def written_summary(spark: SparkSession, out: Layout, start: str | None, end: str | None) -> DataFrame:
    """Rows per table and day in the written tables, for ``start``..``end``."""
    parts = []
    for table in ("observations", "day_context", "chart", "profile"):
        path = getattr(out, table)
        if _exists(spark, path):
            df = spark.read.option("basePath", path).parquet(path)
            parts.append(
                df.where(_within(F.col("dt").cast("string"), start, end))
                .groupBy(F.col("dt").cast("string").alias("dt"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .withColumn("table", F.lit(table))
            )
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return summary.select("table", "dt", "n_rows")


def daily_refresh(spark: SparkSession, raw_root: str, out_root: str, day: str) -> DataFrame:
    """One day's whole chain: ingest, features, retry of failures, profile, recommend and publish.

    Recommendations use the profile of every day written so far, so a daily run
    after a backfill sees the whole history.
    """
    out = Layout(out_root)
    backfill(spark, raw_root, out_root, day, day)
    retry_open_failures(spark, raw_root, out, day)
    markets = read_table(spark, raw_root, "markets")
    requests = read_table(spark, raw_root, "rec_requests").where(to_date_key(F.col("ds")) == day)
    obs_type = observations.observations(read_table(spark, raw_root, "weather_lines")).schema
    obs_back = _read_dt(spark, out.observations, obs_type).where(F.col("dt") == day)
    snapshot = wx.request_snapshot_context(requests, markets, obs_back)
    chart_all = _read_dt(spark, out.chart, charts.clean_chart(read_table(spark, raw_root, "chart_rows")).schema)
    day_type = wx.daily_context(obs_back).schema
    profile_type = profile.build_profile(
        chart_all, read_store(spark, out), markets, _read_dt(spark, out.day_context, day_type)
    ).schema
    history = _read_dt(spark, out.profile, profile_type).select(*profile.PROFILE_COLUMNS)
    recs = recommend.recommend(
        snapshot,
        profile.context_centroids(history),
        features.complete_features(read_store(spark, out)),
        chart_all,
        charts.track_catalog(chart_all),
    ).checkpoint(eager=True)
    replace_partitions(recs, out.recommendations)
    write_documents(recommend.recommendation_documents(recs), out.documents).write.format("noop").mode("overwrite").save()
    return written_summary(spark, out, day, day).unionByName(
        recs.groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table", F.lit("recommendations"))
        .select("table", "dt", "n_rows")
    )

