"""Which days the files of a raw table hold, so that a run over few days reads few files.

Raw tables are stored as they land, not by day, and a file may hold lines of other days than
it was fetched for. The index is filled from the rows themselves. Each file is read for it
once; a file that was replaced is read again.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX = "file string, modified timestamp, day string"
#: Day of rows that name no valid one. Every run takes their files.
NO_DAY = "none"


def _open(spark: SparkSession, schema, files: list[str]) -> DataFrame:
    # Paths in metadata are encoded as in a URI.
    return spark.read.schema(schema).parquet(*map(unquote, files)) if files else spark.createDataFrame([], schema)


def _days(rows: DataFrame, day: Column) -> DataFrame:
    found = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))
    return found.select("file", "modified", day.alias("day")).distinct()


def days_of_files(rows: DataFrame, day: Column, index_path: str) -> DataFrame:
    """``file`` and ``day`` of all days that the files of ``rows``, a Parquet table as read, hold.

    ``day`` gives a row's day, NULL for rows that no run needs. The index lies at
    ``index_path`` and grows with each call.
    """
    spark = rows.sparkSession
    listed = _days(rows, F.lit(None).cast("string")).drop("day").checkpoint(eager=True)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(index_path)
    if jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        known = spark.read.schema(INDEX).parquet(index_path).select("file", "modified")
        new = listed.join(known.distinct(), ["file", "modified"], "left_anti")
    else:
        new = listed
    unread = [r["file"] for r in new.collect()]
    if unread:
        _days(_open(spark, rows.schema, unread), day).coalesce(1).write.mode("append").parquet(index_path)
    return spark.read.schema(INDEX).parquet(index_path).join(listed, ["file", "modified"], "left_semi")


def rows_of_days(rows: DataFrame, day: Column, index_path: str, start: str, end: str) -> DataFrame:
    """``rows`` without the files that hold no day from ``start`` to ``end``, by their index.

    A table in one file is returned as it is.
    """
    if len(rows.inputFiles()) < 2:
        return rows
    index = days_of_files(rows, day, index_path)
    wanted = index.where(F.col("day").between(start, end) | (F.col("day") == NO_DAY)).select("file").distinct()
    return _open(rows.sparkSession, rows.schema, sorted(r["file"] for r in wanted.collect()))
