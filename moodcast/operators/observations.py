"""Hourly observation payloads to typed observations.

A payload line is skipped (blank, white space only, or ``#`` in the first
character), rejected (not 46 tokens, or an invalid ``tm``/``stn`` key) or accepted.
One observation per ``(stn, tm)`` survives, the latest fetch winning, so re-fetched
final values replace provisional ones.

The winner is chosen on the raw line, keyed by the two leading tokens, before any
field is typed: a station-hour polled hundreds of times is combined map-side and
only one line per station-hour pays for the 46-field parse.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.functions.dates import is_valid_yyyymmdd
from moodcast.schemas import CLASSIFICATION_MEASURES, OBSERVATION_FIELDS, OBSERVATION_VALUES, OBSERVATION_WIDTH

# Missing-value sentinel: a lone '-' or a number equal to -9.
MISSING_TOKEN = "-"
MISSING_NUMBER = -9.0
WS = r"[ \t\r\n\f]"


def is_skipped(line: Column) -> Column:
    return F.coalesce(line.rlike(f"^{WS}*$") | line.startswith("#"), F.lit(True))


def _is_odd(line: Column) -> Column:
    return (
        line.contains("\t") | line.contains("\r") | line.contains("\n") | line.contains("\f")
        | line.contains("  ") | line.startswith(" ") | line.endswith(" ")
    )


def normalized(line: Column) -> Column:
    """The line with every run of white space turned into one blank, and no blank at either end.

    Most lines are already clean; cheap substring tests pick out the few with
    tabs, carriage returns or runs of blanks, and only those go through the
    regular expression.
    """
    return F.when(_is_odd(line), F.trim(F.regexp_replace(line, f"{WS}+", " "))).otherwise(line)


def tokens(line: Column) -> Column:
    # Splitting on one literal blank takes Java's fast path, with no regex engine.
    return F.split(normalized(line), " ")


def _n_tokens(norm: Column) -> Column:
    return F.when(norm == "", F.lit(0)).otherwise(F.size(F.split(norm, " ")))


def _first(norm: Column) -> Column:
    return F.substring_index(norm, " ", 1)


def _second(norm: Column) -> Column:
    return F.substring_index(F.substring_index(norm, " ", 2), " ", -1)


def is_accepted(line: Column) -> Column:
    """Whether a line, as it landed, is an observation.

    One pattern decides nearly every line. Only a station with a sign or ten digits and
    more is read as a number, since it may be the missing sentinel or out of range.
    """
    stn = _second(normalized(line)).try_cast("double")
    other = line.rlike(_line_pattern(r"[+-]?+[0-9]++(?:\.0++)?+")) & (stn != MISSING_NUMBER) & stn.try_cast("int").isNotNull()
    return F.coalesce(F.when(line.rlike(_line_pattern(r"[0-9]{1,9}+(?:\.0++)?+")), True).otherwise(other), F.lit(False))


def _line_pattern(station: str) -> str:
    """All tokens of an observation, the time and a station first, apart by any white space."""
    gap, token = r"[ \t\r\n\f]", r"[^ \t\r\n\f]"
    return rf"\A{gap}*+[0-9]{{12}}{gap}++{station}(?:{gap}++{token}++){{{OBSERVATION_WIDTH - 2}}}+{gap}*+\z"


def _cast(tok: Column) -> Column:
    """A token as a double, NULL for text.

    A cast alone also reads ``5d``, ``NaN`` and ``Infinity``. These end in a letter, and
    all letters sort after the digits and the point. Text and the missing sign never reach
    the cast: a failed one costs more than all the rest.
    """
    return F.when((tok != MISSING_TOKEN) & (F.substring(tok, -1, 1) <= "9"), tok).try_cast("double")


def _apart(value: Column) -> Column:
    """``value`` unchanged, but from a function that Spark doesn't merge with the steps around it.

    Merged, the steps for all fields become one method that is too long for Java to compile,
    and parsing takes several times as long.
    """
    return F.get(F.transform(F.array(value), lambda x: x), F.lit(0))


def typed_token(tok: Column, kind: str, exempt: bool = False, value: Column | None = None) -> Column:
    """A token read as ``kind``; sentinels and non-numbers become NULL.

    ``exempt`` keeps -9 as a value, for measures that can really have it. ``value`` is the
    token as a double, where it was cast before.
    """
    value = _cast(tok) if value is None else value
    value = F.when(F.abs(value) < float("inf"), value)  # what overflows isn't a number
    if kind == "string":
        if exempt:
            return F.when(tok != MISSING_TOKEN, tok)
        return F.when((tok != MISSING_TOKEN) & F.coalesce(value != MISSING_NUMBER, F.lit(True)), tok)
    present = value.isNotNull() if exempt else value != MISSING_NUMBER
    if kind == "double":
        return F.when(present, value)
    if kind == "int":
        return F.when(present & (value == F.floor(value)), value.try_cast("int"))
    raise ValueError(kind)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that look like data but cannot become an observation."""
    line = F.col("line")
    n_tokens = _n_tokens(normalized(line))
    return lines.where(~is_accepted(line) & ~is_skipped(line)).select(
        "line_id", "fetch_id", "station", "dt",
        n_tokens.cast("int").alias("n_tokens"),
        F.when(n_tokens != OBSERVATION_WIDTH, F.lit("width")).otherwise(F.lit("key")).alias("reason"),
        "line",
    )


def accepted_lines(lines: DataFrame, skipped: bool = False) -> DataFrame:
    """Accepted lines with their key: ``stn, tm, line_id, fetched_at, line`` (``line`` normalised).

    With ``skipped``, skipped lines stay too and have no key, so that one pass counts both.
    """
    line, norm = F.col("line"), F.col("_norm")
    keyless = is_skipped(line) if skipped else F.lit(False)
    kept = lines.where(is_accepted(line) | keyless).withColumns({"_norm": normalized(line), "_keyed": ~keyless})
    return kept.select(
        F.when(F.col("_keyed"), _second(norm).try_cast("double").try_cast("int")).alias("stn"),
        F.when(F.col("_keyed"), _first(norm)).alias("tm"),
        "line_id",
        "fetched_at",
        norm.alias("line"),
    )


def line_day(line: Column, requested: Column) -> Column:
    """The day a line belongs to: that of its observation, or the requested one if it is rejected.

    NULL for lines that are skipped, 'none' where a rejected line names no valid day.
    """
    asked = F.when(is_valid_yyyymmdd(requested), requested).otherwise(F.lit("none"))
    return F.when(is_accepted(line), leading_day(line)).when(~is_skipped(line), asked)


def leading_day(line: Column) -> Column:
    """The first eight characters of a line's text: if it is accepted, its observation's day."""
    return F.substring(F.ltrim(line, F.lit(" \t\r\n\f")), 1, 8)


def parse_fields(df: DataFrame, line_col: str = "line", exempt: Collection[str] = (),
                 fields: Collection[str] = OBSERVATION_VALUES) -> DataFrame:
    """Adds the typed value columns ``fields`` parsed from the normalised line in ``line_col``.

    ``exempt`` names measures in which -9 is a value rather than a missing one.
    """
    wanted = [(i, name, kind) for i, (name, kind) in enumerate(OBSERVATION_FIELDS) if name in fields]
    # Every wanted token is cast once, in a step of its own: below, each value is used several times.
    toks = df.withColumn("_toks", _apart(F.split(F.col(line_col), " ")))
    toks = toks.withColumn("_values", F.transform(F.array(*[F.get("_toks", F.lit(i)) for i, _, _ in wanted]), _cast))

    def typed_field(at: int, i: int, name: str, kind: str) -> Column:
        value = typed_token(F.get("_toks", F.lit(i)), kind, name in exempt, F.get("_values", F.lit(at)))
        return _apart(value) if kind == "string" else value

    typed = [typed_field(at, i, name, kind).alias(name) for at, (i, name, kind) in enumerate(wanted)]
    keep = [c for c in df.columns if c not in OBSERVATION_VALUES]
    return toks.select(*keep, *typed)


OBSERVATION_COLUMNS = ["stn", "tm", "dt", *OBSERVATION_VALUES, "line_id", "fetched_at"]


def latest_lines(accepted: DataFrame) -> DataFrame:
    """One raw line per ``(stn, tm)``: the greatest ``(fetched_at, line_id)`` wins."""
    winner = F.max(F.struct("fetched_at", "line_id", "line"))
    return accepted.groupBy("stn", "tm").agg(winner.alias("w")).select(
        "stn", "tm", F.col("w.line_id").alias("line_id"), F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.line").alias("line"),
    )


def measures(lines: DataFrame) -> DataFrame:
    """What weather contexts need of the observations; the other fields aren't parsed."""
    parsed = parse_fields(latest_lines(accepted_lines(lines)), fields=CLASSIFICATION_MEASURES)
    return parsed.select("stn", "tm", F.substring("tm", 1, 8).alias("dt"), *CLASSIFICATION_MEASURES)


def observations(lines: DataFrame, exempt: Collection[str] = ()) -> DataFrame:
    """Typed, de-duplicated observations, one per station and hour."""
    winners = latest_lines(accepted_lines(lines))
    return parse_fields(winners, exempt=exempt).withColumn("dt", F.substring("tm", 1, 8)).select(*OBSERVATION_COLUMNS)


def corrected(obs: DataFrame, corrections: DataFrame) -> DataFrame:
    """``obs`` after reissued lines replaced or added whole observations.

    Among several corrections of one station and hour the latest issue wins, whatever
    the fetch time of the observation it replaces. The result has the columns of ``obs``.
    """
    lines = corrections.select(
        F.col("correction_id").alias("line_id"), F.col("issued_at").alias("fetched_at"), "line"
    )
    new = observations(lines)
    return obs.join(new.select("stn", "tm"), ["stn", "tm"], "left_anti").select(*obs.columns).unionByName(new.select(*obs.columns))


def typed_accepted(lines: DataFrame) -> DataFrame:
    """Every accepted line, typed, before choosing one per ``(stn, tm)``."""
    return parse_fields(accepted_lines(lines)).withColumn("dt", F.substring("tm", 1, 8))


def observation_conflicts(lines: DataFrame) -> DataFrame:
    """Station-hours reported more than once with differing typed values.

    Only hours with differing texts can have differing values, so a first pass by hashes
    leaves out all others, and just what may conflict is parsed. There, repeats of the same text (white space aside) are first collapsed with their
    count, so repeated polls cost one parse; a second aggregation on the typed
    tuple merges texts that type alike, and a third counts the variants.
    """
    lines = accepted_lines(lines)
    text = F.xxhash64("line")
    spread = lines.groupBy("stn", "tm").agg(F.min(text).alias("least"), F.max(text).alias("most"))
    lines = lines.join(spread.where("least != most").select("stn", "tm"), ["stn", "tm"], "left_semi")
    texts = lines.groupBy("stn", "tm", F.col("line").alias("text")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    variants = parse_fields(texts, "text").groupBy("stn", "tm", *OBSERVATION_VALUES).agg(
        F.sum("n").alias("n"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    return (
        variants.groupBy("stn", "tm")
        .agg(
            F.sum("n").cast("bigint").alias("n_lines"),
            F.count(F.lit(1)).cast("bigint").alias("n_variants"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("n_variants") > 1)
    )


def latest_per_key_typed(typed: DataFrame) -> DataFrame:
    """One typed observation per ``(stn, tm)``, greatest ``(fetched_at, line_id)`` winning.

    Used to merge newly parsed rows into stored ones; a max over a struct led by
    the ordering keys is combined map-side.
    """
    payload = F.struct("fetched_at", "line_id", *OBSERVATION_VALUES)
    return typed.groupBy("stn", "tm").agg(F.max(payload).alias("w")).select(
        "stn", "tm", F.substring("tm", 1, 8).alias("dt"),
        *[F.col(f"w.{c}").alias(c) for c in OBSERVATION_VALUES],
        F.col("w.line_id").alias("line_id"), F.col("w.fetched_at").alias("fetched_at"),
    )


def station_hours(obs: DataFrame, station: int, first_hour: int = 0, last_hour: int = 23) -> DataFrame:
    """Observations of one station from ``first_hour`` to ``last_hour`` of each day, both included."""
    hours = F.substring("tm", 9, 2).between(f"{first_hour:02d}", f"{last_hour:02d}")
    return obs.where((F.col("stn") == station) & hours)
