"""Day keys.

Days are stored as 8-character ``YYYYMMDD`` strings, so text order is date order
and partition directories read naturally. ``DateType`` is used only for
arithmetic and validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEY_FORMAT = "yyyyMMdd"


def is_valid_yyyymmdd(c: Column) -> Column:
    """True when ``c`` is eight digits forming a real calendar date."""
    return F.coalesce(
        c.rlike(r"^[0-9]{8}$") & F.try_to_date(c, DAY_KEY_FORMAT).isNotNull(), F.lit(False)
    )


def to_date_key(c: Column) -> Column:
    """``YYYY-MM-DD`` or ``YYYYMMDD`` to ``YYYYMMDD``; NULL unless a valid date."""
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    compact = F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, DAY_KEY_FORMAT))
    return F.date_format(F.coalesce(iso, compact), DAY_KEY_FORMAT)


def date_key(c: Column) -> Column:
    """``YYYY-MM-DD`` to ``YYYYMMDD``, NULL unless it is a valid ISO date."""
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.date_format(iso, DAY_KEY_FORMAT)


def key_to_date(c: Column) -> Column:
    return F.try_to_date(c, DAY_KEY_FORMAT)


def shift_day_key(c: Column, days: int) -> Column:
    return F.date_format(F.date_add(key_to_date(c), days), DAY_KEY_FORMAT)


def next_day_key(c: Column) -> Column:
    return shift_day_key(c, 1)


def prev_day_key(c: Column) -> Column:
    return shift_day_key(c, -1)


def iso_day(c: Column) -> Column:
    """``YYYYMMDD`` to ``YYYY-MM-DD``."""
    return F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))


def date_spine(start: Column, end: Column) -> Column:
    """Every day key from ``start`` to ``end`` (``YYYYMMDD``), both inclusive; empty when start is after end.

    Use with ``explode``; one row per day.
    """
    a, b = key_to_date(start), key_to_date(end)
    days = F.when(a <= b, F.sequence(a, b, F.expr("interval 1 day"))).otherwise(F.array().cast("array<date>"))
    return F.transform(days, lambda d: F.date_format(d, DAY_KEY_FORMAT))
