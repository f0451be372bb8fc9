"""Writing the failure ledger: a CSV of ``track_id,date`` rows for fetches to retry.

A retry replaces the whole ledger, while readers may be at work on the old one. Its rows are
therefore written to a new location, and a list of versions beside the ledger then names
that location as current. An empty version has no location, so a ledger without open
failures reads as empty although the old files are still there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from moodcast.sources.ledger import VERSIONS, current_version, versions_path


def append_failures(failed: DataFrame, path: str) -> None:
    """Appends ``track_id, date`` rows to the ledger at ``path``."""
    version = current_version(failed.sparkSession, path)
    if version and not version["location"]:
        replace_ledger(failed, path)
        return
    location = version["location"] if version else path
    failed.select("track_id", "date").write.mode("append").option("header", True).csv(location)


def replace_ledger(entries: DataFrame, path: str) -> int:
    """Makes ``entries`` the whole ledger at ``path``; returns how many there are."""
    spark = entries.sparkSession
    entries = entries.select("track_id", "date").checkpoint(eager=True)
    before = current_version(spark, path)
    number = before["version"] + 1 if before else 1
    n, location = entries.count(), None
    if n:
        location = f"{path.rstrip('/')}_v{number}_{uuid.uuid4().hex[:8]}"
        entries.write.option("header", True).csv(location)
    spark.createDataFrame([(number, location, n)], VERSIONS).coalesce(1).write.mode("append").parquet(versions_path(path))
    return n
