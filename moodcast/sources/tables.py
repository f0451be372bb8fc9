"""Raw table readers with explicit schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files). Passing
the schema means Spark never infers types from footers and prunes columns and
pushes filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodcast.schemas import RAW_TABLES


#: Session setting: partitions for tables that are parsed, unset or 0 for those of the scan.
PARSE_PARTITIONS = "spark.moodcast.parsePartitions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Reads raw table ``name`` under ``root`` with its declared schema.

    ``spread`` is for tables whose rows feed CPU-heavy parsing.
    """
    df = spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))
    return dealt_out(df) if spread else df


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` over as many partitions as the session sets in ``PARSE_PARTITIONS``, if it does.

    Set it for input in fewer files than there are cores; large inputs have enough splits.
    """
    parts = int(df.sparkSession.conf.get(PARSE_PARTITIONS, "0"))
    return df.repartition(parts) if parts else df


def read_days(spark: SparkSession, path: str, schema, start: str | None = None, end: str | None = None) -> DataFrame:
    """A ``dt``-partitioned table written by the jobs, optionally limited to ``start``..``end``.

    The schema keeps ``dt`` as text and the day bounds become partition filters,
    so only the requested day folders are listed and read.
    """
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if start is not None:
        df = df.where(df["dt"] >= start)
    if end is not None:
        df = df.where(df["dt"] <= end)
    return df


def read_profile(spark: SparkSession, path: str, weather_code: int | None = None, temp_code: int | None = None,
                 start: str | None = None, end: str | None = None) -> DataFrame:
    """The profile table, pruned to one context and/or a day range by partition filters."""
    from moodcast.operators.profile import PROFILE_COLUMNS

    schema = (
        "market string, track_id string, artist_names string, track_name string, streams bigint, "
        "bpm int, danceability int, happiness int, dt string, weather_code int, temp_code int"
    )
    df = read_days(spark, path, schema, start, end)
    if weather_code is not None:
        df = df.where(df["weather_code"] == weather_code)
    if temp_code is not None:
        df = df.where(df["temp_code"] == temp_code)
    return df.select(*PROFILE_COLUMNS)
