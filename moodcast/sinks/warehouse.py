"""Loading profile days into a warehouse (catalog) table.

The table is partitioned by day; the context codes stay ordinary columns, so the
table carries every column of the profile. Loading replaces the loaded days and
keeps all others.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    # insertInto follows the session's overwrite mode, not a writer option, so
    # the mode is set for the load and restored afterwards.
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def load_days(spark: SparkSession, rows: DataFrame, table: str, days: list[str] | None = None) -> None:
    """Loads ``rows`` (profile rows) into ``table``, replacing the given days.

    With ``days`` None every day present in ``rows`` is loaded. A listed day with
    no rows any more is emptied in the table.
    """
    columns = [c for c in rows.columns if c != "dt"] + ["dt"]
    if days is not None:
        rows = rows.where(F.col("dt").isin(list(days)))
    rows = rows.select(*columns)
    if not spark.catalog.tableExists(table):
        rows.limit(0).write.partitionBy("dt").format("parquet").saveAsTable(table)
    with _session_conf(spark, OVERWRITE_MODE, "dynamic"):
        rows.write.insertInto(table, overwrite=True)
    if days:
        present = {r["dt"] for r in rows.select("dt").distinct().collect()}
        emptied = sorted(set(days) - present)
        if emptied:
            view = f"_empty_{table.replace('.', '_')}"
            rows.limit(0).drop("dt").createOrReplaceTempView(view)
            with _session_conf(spark, OVERWRITE_MODE, "static"):
                for day in emptied:
                    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (dt = '{day}') SELECT * FROM {view}")
            spark.catalog.dropTempView(view)
