"""Writers for the raw file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_observation_csv(obs: DataFrame, path: str) -> None:
    """Observations as UTF-8 CSV with a header, one folder per day; NULL is an empty field.

    Only the days present are replaced, so a day can be written again.
    """
    from moodcast.sources.files import observation_csv_schema

    (
        obs.select(*[f.name for f in observation_csv_schema().fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("encoding", "UTF-8")
        .partitionBy("dt")
        .csv(path)
    )
