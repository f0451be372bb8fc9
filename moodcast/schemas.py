"""Explicit schemas for every raw table and for the typed tables the jobs write.

Every reader passes one of these schemas, so no job depends on Parquet footer
inference, and a column that disappears or changes type fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw tables ---------------------------------------------------------------

WEATHER_LINES = struct(
    ("line_id", LONG),
    ("fetch_id", LONG),
    ("station", INT),
    ("dt", STR),
    ("fetched_at", TS),
    ("line_no", INT),
    ("line", STR),
)

CHART_ROWS = struct(
    ("row_id", LONG),
    ("file_name", STR),
    ("loaded_at", TS),
    ("line_no", INT),
    ("rank", STR),
    ("uri", STR),
    ("artist_names", STR),
    ("track_name", STR),
    ("source", STR),
    ("peak_rank", STR),
    ("previous_rank", STR),
    ("days_on_chart", STR),
    ("streams", STR),
)

TRACK_FEATURES = struct(
    ("track_id", STR),
    ("bpm", LONG),
    ("danceability", LONG),
    ("happiness", LONG),
    ("stored_at", TS),
)

TRACK_PAGES = struct(
    ("page_id", LONG),
    ("track_id", STR),
    ("fetched_at", TS),
    ("status", INT),
    ("html", STR),
)

FETCH_FAILURES = struct(("track_id", STR), ("date", STR))

MARKETS = struct(("market", STR), ("station", INT), ("label", STR), ("since", STR))

REC_REQUESTS = struct(
    ("request_id", LONG),
    ("market", STR),
    ("ds", STR),
    ("requested_at", TS),
)

WEATHER_CORRECTIONS = struct(
    ("correction_id", LONG),
    ("station", INT),
    ("dt", STR),
    ("issued_at", TS),
    ("line", STR),
)

RAW_TABLES: dict[str, T.StructType] = {
    "weather_lines": WEATHER_LINES,
    "chart_rows": CHART_ROWS,
    "track_features": TRACK_FEATURES,
    "track_pages": TRACK_PAGES,
    "fetch_failures": FETCH_FAILURES,
    "markets": MARKETS,
    "weather_corrections": WEATHER_CORRECTIONS,
    "rec_requests": REC_REQUESTS,
}

# Observation payload ------------------------------------------------------

# The 46 whitespace-separated fields of an hourly surface observation line,
# in payload order, with the type each token is read as.
OBSERVATION_FIELDS: list[tuple[str, str]] = [
    ("tm", "string"), ("stn", "int"), ("wd", "int"), ("ws", "double"),
    ("gst_wd", "int"), ("gst_ws", "double"), ("gst_tm", "int"), ("pa", "double"),
    ("ps", "double"), ("pt", "int"), ("pr", "double"), ("ta", "double"),
    ("td", "double"), ("hm", "double"), ("pv", "double"), ("rn", "double"),
    ("rn_day", "double"), ("rn_jun", "double"), ("rn_int", "double"), ("sd_hr3", "double"),
    ("sd_day", "double"), ("sd_tot", "double"), ("wc", "int"), ("wp", "int"),
    ("ww", "string"), ("ca_tot", "int"), ("ca_mid", "int"), ("ch_min", "int"),
    ("ct", "string"), ("ct_top", "int"), ("ct_mid", "int"), ("ct_low", "int"),
    ("vs", "int"), ("ss", "double"), ("si", "double"), ("st_gd", "int"),
    ("ts", "double"), ("te_005", "double"), ("te_01", "double"), ("te_02", "double"),
    ("te_03", "double"), ("st_sea", "int"), ("wh", "double"), ("bf", "int"),
    ("ir", "int"), ("ix", "int"),
]

OBSERVATION_WIDTH = len(OBSERVATION_FIELDS)

# The 44 measured fields after the (tm, stn) key.
OBSERVATION_VALUES = [name for name, _ in OBSERVATION_FIELDS[2:]]

# The six measures that weather classification reads.
CLASSIFICATION_MEASURES = ["ta", "rn", "rn_day", "sd_hr3", "sd_day", "ca_tot"]

# Audio features kept per track and used for recommendation.
FEATURES = ["bpm", "danceability", "happiness"]
