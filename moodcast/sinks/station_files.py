"""One station's observations as one CSV file for each day."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.schemas import OBSERVATION_FIELDS
from moodcast.sinks.documents import write_documents


def write_station_days(obs: DataFrame, root: str) -> DataFrame:
    """Writes ``weather_raw-<dt>.csv`` under ``root`` for each day of one station's observations.

    A file has a header with the field names in upper case and one line per observation in
    the order of time; NULL is an empty field. Files of the same days are replaced, others
    stay; without observations there are no files. Returns ``path`` and ``n_bytes`` of each.
    """
    filesystem, base = fs.FileSystem.from_uri(root)
    filesystem.create_dir(base, recursive=True)
    names = [name for name, _ in OBSERVATION_FIELDS]
    header = ",".join(names).upper()
    # A day of one station has few lines, so they fit in one row.
    lines = F.array_sort(F.collect_list(F.struct("tm", F.to_csv(F.struct(*names)).alias("line"))))
    days = obs.groupBy("dt").agg(lines.alias("lines")).select(
        F.format_string("weather_raw-%s.csv", "dt").alias("path"),
        F.concat(F.lit(header + "\n"), F.array_join(F.col("lines.line"), "\n"), F.lit("\n")).alias("csv"),
    )
    written = write_documents(days, root, "csv").checkpoint(eager=True)
    return written
