"""Keeps chart days that were recovered from the next day's file apart from those that landed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodcast.operators import charts
from moodcast.session import ensure_checkpoint_dir
from moodcast.sinks.partitioned import replace_days

RECOVERED = "market string, rank int, track_id string, artist_names string, track_name string, days_on_chart int, dt string"
COLUMNS = ["market", "dt", "rank", "track_id", "artist_names", "track_name", "days_on_chart"]


def update_recovered_days(chart_rows: DataFrame, markets: DataFrame, path: str) -> DataFrame:
    """Brings the table of recovered days at ``path`` up to date with the raw chart and returns it.

    A stored day whose own file has landed since is dropped.
    """
    spark = chart_rows.sparkSession
    ensure_checkpoint_dir(spark)
    recovered = charts.recovered_chart_days(charts.clean_chart_rows(chart_rows), markets).checkpoint(eager=True)
    # An append of nothing makes the table, so that it can be read in any case.
    spark.createDataFrame([], RECOVERED).write.mode("append").parquet(path)
    table = spark.read.schema(RECOVERED).option("basePath", path).parquet(path)
    days = {r["dt"] for r in table.select("dt").union(recovered.select("dt")).distinct().collect()}
    replace_days(recovered, path, sorted(days))
    return spark.read.schema(RECOVERED).option("basePath", path).parquet(path).select(*COLUMNS)
