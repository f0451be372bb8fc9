"""Reading the failure ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moodcast.schemas import FETCH_FAILURES

VERSIONS = "version int, location string, n_entries long"


class LedgerFormatError(ValueError):
    """The ledger lacks a required column."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def versions_path(path: str) -> str:
    """The list of a ledger's versions, kept beside it once it was replaced."""
    return f"{path.rstrip('/')}_versions"


def current_version(spark: SparkSession, path: str) -> Row | None:
    """The newest version of the ledger, or None while it was never replaced."""
    if not _exists(spark, versions_path(path)):
        return None
    return spark.read.schema(VERSIONS).parquet(versions_path(path)).orderBy(F.desc("version")).first()


def read_ledger(spark: SparkSession, path: str | None, fmt: str = "csv") -> DataFrame:
    """The ledger as ``track_id, date`` strings; an absent or emptied ledger reads as empty.

    A CSV ledger is read by its header, so a file missing ``track_id`` or
    ``date`` stops with a clear error instead of shifting columns.
    """
    empty = spark.createDataFrame([], FETCH_FAILURES)
    if path is None:
        return empty
    version = current_version(spark, path)
    if version:
        path, fmt = version["location"], "csv"
    if path is None or not _exists(spark, path):
        return empty
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [c for c in ("track_id", "date") if c not in df.columns]
    if missing:
        raise LedgerFormatError(f"failure ledger at {path} lacks column(s): {', '.join(missing)}")
    return df.selectExpr("CAST(track_id AS STRING) AS track_id", "CAST(date AS STRING) AS date")
