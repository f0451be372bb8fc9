"""Readers for the raw file formats: payload text, observation CSV and chart CSV.

They produce the same shapes as the raw tables, so every job runs unchanged on
data that lands as files instead of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.schemas import OBSERVATION_FIELDS

CHART_CSV_COLUMNS = ["rank", "uri", "artist_names", "track_name", "source", "peak_rank", "previous_rank",
                     "days_on_chart", "streams"]
_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}


def read_payload_text(spark: SparkSession, path: str) -> DataFrame:
    """Observation payload files as ``weather_lines``-shaped rows, one per line.

    A file is one fetch: ``fetch_id`` is a hash of its path, ``fetched_at`` its
    modification time and ``line_id`` a hash of path and line number. ``station``
    and ``dt`` stay NULL; the parser takes both from the line itself.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    numbered = _number_lines(lines, first=1)
    return numbered.select(
        F.xxhash64("file", "line_no").alias("line_id"),
        F.xxhash64("file").alias("fetch_id"),
        F.lit(None).cast("int").alias("station"),
        F.lit(None).cast("string").alias("dt"),
        F.col("modified").cast("timestamp_ntz").alias("fetched_at"),
        "line_no",
        "line",
    )


def _number_lines(df: DataFrame, first: int) -> DataFrame:
    """Adds ``line_no``: the row's position in its ``file``, counting from ``first``.

    A large file is read in several splits, each by its own task. A row's number is its
    place in the split plus the rows of all splits before, so no task has to see a file
    whole. ``block`` is the split's place in the file.
    """
    rows = df.withColumn("_pos", F.monotonically_increasing_id())
    splits = rows.groupBy("file", "block").agg(F.min("_pos").alias("_start"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = F.col("_pos") - F.col("_start") + F.col("_before") + first
    numbered = rows.join(splits, ["file", "block"]).withColumn("line_no", number.cast("int"))
    return numbered.drop("_pos", "_start", "_n", "_before", "block")


def observation_csv_schema() -> T.StructType:
    """Column order of observation CSV files: the 46 payload fields, then the source line and fetch time."""
    return T.StructType(
        [T.StructField(n, _SPARK_TYPES[k], True) for n, k in OBSERVATION_FIELDS]
        + [T.StructField("line_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
           T.StructField("dt", T.StringType())]
    )


def read_observation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Observation CSV with a header, as written by ``write_observation_csv``; empty is NULL.

    Columns go by the names in the header, whatever their order.
    """
    named = spark.read.option("header", True).option("basePath", path).csv(path)
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in observation_csv_schema()])


def read_station_days(spark: SparkSession, path: str) -> DataFrame:
    """Files as written by ``write_station_days``: ``file_name``, ``dt`` and the 46 fields.

    Each file is read by its own header, so files may differ in the order of their columns.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter="weather_raw-*.csv").select(
        F.col("_metadata.file_name").alias("file_name"), F.split("value", "\r?\n").alias("lines")
    )
    columns = ", ".join(f"c{i} string" for i in range(len(OBSERVATION_FIELDS)))
    parsed = files.select(
        "file_name",
        F.split(F.lower(F.col("lines")[0]), ",").alias("header"),
        F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line"),
    ).where("line != ''").withColumn("fields", F.from_csv("line", columns))
    values = F.array(*[F.col(f"fields.c{i}") for i in range(len(OBSERVATION_FIELDS))])
    named = parsed.select("file_name", "header", values.alias("fields"))

    def field(name: str, kind: str):
        return F.get("fields", (F.array_position("header", name) - 1).cast("int")).cast(_SPARK_TYPES[kind]).alias(name)

    dt = F.regexp_extract("file_name", r"^weather_raw-(.*)\.csv$", 1)
    return named.select("file_name", dt.alias("dt"), *[field(name, kind) for name, kind in OBSERVATION_FIELDS])


def read_chart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Chart CSV files (``charts/<market>/<YYYY-MM-DD>.csv`` under ``path``) as ``chart_rows``.

    Quoted fields may hold commas and doubled quotes; every field stays text. The
    file name, relative to the folder holding ``charts/``, carries market and
    day; ``loaded_at`` is the file's modification time.
    """
    # Without a schema columns go by the names in the header, and all are text.
    rows = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    with_file = rows.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
    )
    # The header is line 1, so data lines count from 2.
    numbered = _number_lines(with_file, first=2)
    return numbered.select(
        F.xxhash64("file", "loaded_at", "line_no").alias("row_id"),
        F.regexp_extract("file", r"(charts/[^/]+/[^/]+)$", 1).alias("file_name"),
        "loaded_at",
        "line_no",
        *CHART_CSV_COLUMNS,
    )
