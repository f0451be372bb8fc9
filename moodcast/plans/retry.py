"""The failure-ledger retry job.

Ledger tracks with a successful page since are stored (the first record wins)
and leave the ledger; the rest become the new ledger. When nothing remains the
ledger reads as empty, so no later run tries them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodcast.operators import features
from moodcast.schemas import TRACK_FEATURES
from moodcast.sinks.ledger import replace_ledger
from moodcast.sources.ledger import read_ledger


def retry_failures(spark: SparkSession, ledger_path: str, store_path: str, pages: DataFrame,
                   ledger_format: str = "csv") -> int:
    """Stores recovered tracks and replaces the ledger by what is left; returns how many remain.

    Stops with a clear error when the ledger lacks ``track_id`` or ``date``.
    """
    ledger = read_ledger(spark, ledger_path, ledger_format)
    store = spark.read.schema(TRACK_FEATURES).parquet(store_path)
    wanted = ledger.select("track_id").distinct()
    recovered = features.new_store_records(store, pages.join(wanted, "track_id", "left_semi"))
    recovered = recovered.checkpoint(eager=True)
    remaining = features.remaining_ledger(ledger, store, pages).checkpoint(eager=True)
    recovered.write.mode("append").parquet(store_path)
    return replace_ledger(remaining, ledger_path)
