"""Reading published recommendation documents back into rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ITEMS = "array<struct<track_id:string,artist_names:string,track_name:string>>"
KEYS = ("track_id", "artist_names", "track_name")
PATH_PATTERN = r"recommendations/([^/]+)/([0-9]{4})-([0-9]{2})-([0-9]{2})\.json$"


def scan_documents(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, unreadable)`` for every document under ``root/recommendations``.

    ``rows`` has one row per array element in written order; ``unreadable`` lists
    files that are not a JSON array of such objects, instead of failing the scan.
    """
    files = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .text(f"{root.rstrip('/')}/recommendations")
        .select(F.col("_metadata.file_path").alias("file"), F.col("value"))
    )
    parsed = files.select(
        "file",
        F.regexp_extract("file", PATH_PATTERN, 1).alias("market"),
        F.concat(*[F.regexp_extract("file", PATH_PATTERN, i) for i in (2, 3, 4)]).alias("dt"),
        F.from_json("value", ITEMS, {"mode": "PERMISSIVE"}).alias("items"),
        F.from_json("value", "array<map<string,string>>", {"mode": "PERMISSIVE"}).alias("objects"),
        F.col("value").rlike(r"^\s*\[").alias("is_array"),
    )

    # A single object also reads as an array of one, and missing keys read as NULL.
    def has_keys(item: Column) -> Column:
        found = [F.coalesce(F.map_contains_key(item, key), F.lit(False)) for key in KEYS]
        return found[0] & found[1] & found[2]

    well_formed = F.coalesce(F.forall("objects", has_keys), F.lit(False))
    ok = F.col("items").isNotNull() & F.col("is_array") & well_formed & (F.col("market") != "")
    rows = parsed.where(ok).select("market", "dt", F.posexplode("items").alias("pos", "item")).select(
        "market",
        "dt",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.track_id").alias("track_id"),
        F.col("item.artist_names").alias("artist_names"),
        F.col("item.track_name").alias("track_name"),
    )
    unreadable = parsed.where(~ok).select("file")
    return rows, unreadable


def report_unreadable(files: DataFrame, path: str, named: int = 20) -> int:
    """Lists files that could not be read at ``path`` and warns of them; returns how many.

    The warning names the first ``named``. Without such files nothing is written.
    """
    files = files.checkpoint(eager=True)
    n = files.count()
    if n:
        files.write.mode("append").text(path)
        first = [r["file"] for r in files.orderBy("file").limit(named).collect()]
        logging.getLogger(__name__).warning("%d unreadable recommendation files, listed in %s: %s", n, path, ", ".join(first))
    return n
