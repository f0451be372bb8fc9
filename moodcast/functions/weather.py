"""Weather and temperature classification as Column expressions.

A *context* is the pair (weather_code, temp_code):

* weather_code: 3 snow, 2 rain, 1 cloudy, 0 clear. The first rule that holds wins,
  and a NULL input never satisfies a rule.
* temp_code: six bands of air temperature, closed on the right, NULL when the
  temperature is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges (inclusive) of temperature bands 0..4 in degrees Celsius; above the
# last edge is band 5.
TEMP_BAND_EDGES = [0, 10, 15, 20, 25]

# Cloud cover (tenths) at or above which a dry day counts as cloudy.
CLOUDY_AT = 5


def _pos(c: Column) -> Column:
    # NULL > 0 is NULL; coalesce so a missing value never meets a rule.
    return F.coalesce(c > 0, F.lit(False))


def weather_code(
    sd_day: Column,
    sd_hr3: Column,
    rn: Column,
    rn_day: Column,
    ca_tot: Column,
    *,
    rn_requires_rn_day: bool = False,
    cloudy_at: float = CLOUDY_AT,
) -> Column:
    """3 snow, 2 rain, 1 cloudy, else 0.

    With ``rn_requires_rn_day`` recent rain ``rn`` counts only when the daily
    total ``rn_day`` is reported, the stricter rule some snapshot readers use.
    """
    rain_now = _pos(rn)
    if rn_requires_rn_day:
        rain_now = rain_now & rn_day.isNotNull()
    return (
        F.when(_pos(sd_day) | _pos(sd_hr3), F.lit(3))
        .when(rain_now | _pos(rn_day), F.lit(2))
        .when(F.coalesce(ca_tot >= cloudy_at, F.lit(False)), F.lit(1))
        .otherwise(F.lit(0))
    )


def temp_code(ta: Column, edges: list[float] = TEMP_BAND_EDGES) -> Column:
    """Band index of ``ta`` among right-closed ``edges``; NULL for NULL input."""
    expr = None
    for band, edge in enumerate(edges):
        expr = F.when(ta <= edge, F.lit(band)) if expr is None else expr.when(ta <= edge, F.lit(band))
    return expr.when(ta > edges[-1], F.lit(len(edges)))


def weather_code_from_sums(
    sums: dict[str, Column], counts: dict[str, Column], cloudy_at: float = CLOUDY_AT
) -> Column:
    """weather_code of the day means, decided on exact decimal sums.

    ``mean > 0`` is ``sum > 0`` and ``mean >= c`` is ``sum >= c * n``, so no
    floating-point rounding of the mean can move a day across a threshold.
    """
    def gt0(name: str) -> Column:
        return F.coalesce(sums[name] > 0, F.lit(False))

    return (
        F.when(gt0("sd_day") | gt0("sd_hr3"), F.lit(3))
        .when(gt0("rn") | gt0("rn_day"), F.lit(2))
        .when(F.coalesce(sums["ca_tot"] >= counts["ca_tot"] * cloudy_at, F.lit(False)), F.lit(1))
        .otherwise(F.lit(0))
    )


def temp_code_from_sum(total: Column, n: Column, edges: list[float] = TEMP_BAND_EDGES) -> Column:
    """temp_code of ``total / n`` decided exactly as ``total <= edge * n``."""
    expr = None
    for band, edge in enumerate(edges):
        cond = total <= n * edge
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.when(total > n * edges[-1], F.lit(len(edges)))
