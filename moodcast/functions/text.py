"""Text-to-value helpers used when raw text columns become typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of a track URI; the bare 22-character id follows it.
TRACK_URI_PREFIX = "spotify:track:"

_INTEGER = r"^[+-]?[0-9]+$"


def trimmed(c: Column) -> Column:
    """Text without blanks, tabs and line ends around it."""
    return F.trim(c, F.lit(" \t\r\n"))


def safe_bigint(c: Column) -> Column:
    """Trimmed text read as a whole number, else NULL ('', 'n/a', '12.0', '120.5')."""
    t = trimmed(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def safe_int(c: Column) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def track_id_from_uri(uri: Column) -> Column:
    """Strips one leading track-URI prefix; other values pass; NULL or '' give NULL."""
    stripped = F.when(
        uri.startswith(TRACK_URI_PREFIX), F.substring(uri, len(TRACK_URI_PREFIX) + 1, 1 << 30)
    ).otherwise(uri)
    return F.when(uri.isNotNull() & (uri != ""), stripped)
