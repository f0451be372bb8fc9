"""Column -> Column building blocks.

Every function here returns a native Spark expression, so callers keep whole-stage
code generation and no Python worker is started.
"""

from moodcast.functions.dates import date_key, is_valid_yyyymmdd, next_day_key, prev_day_key, to_date_key
from moodcast.functions.text import safe_bigint, safe_int, track_id_from_uri
from moodcast.functions.weather import temp_code, weather_code

__all__ = [
    "date_key",
    "is_valid_yyyymmdd",
    "next_day_key",
    "prev_day_key",
    "safe_bigint",
    "safe_int",
    "temp_code",
    "to_date_key",
    "track_id_from_uri",
    "weather_code",
]
