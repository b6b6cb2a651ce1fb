"""Column expressions shared by the models and queries.

Payload values are read as text and cast afterwards, as the feed writes some integers as JSON
strings ("1"). Everything here is a built-in Spark expression, so it stays inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot keys are the poll minute as text; text order is time order.
SNAPSHOT_KEY_FORMAT = "yyyy-MM-dd_HH-mm"
# The five endpoints that are staged, by their routing name.
STAGED_ENDPOINTS = ("matches", "standings", "teams", "scorers", "metadata")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vtext(variant, path: str) -> Column:
    """Text of a JSON value inside a variant: strings as given, numbers as written, null when absent."""
    return F.try_variant_get(_col(variant), path, "string")


def vint(variant, path: str) -> Column:
    """A JSON integer, or a string holding one, as int; null when absent, null or not an integer."""
    return vtext(variant, path).try_cast("int")


def varray(variant, path: str) -> Column:
    """A JSON array as an array of variants; null when absent, null or not an array."""
    return F.try_variant_get(_col(variant), path, "array<variant>")


def json_int(c) -> Column:
    """Text holding an integer, as int; null otherwise."""
    return _col(c).try_cast("int")


def on_field_score(score, side: str, fallback: bool) -> Column:
    """Regular time plus extra time (absent extra time counts 0), never shoot-out goals.

    With ``fallback`` a match without a regular-time figure takes its full-time figure,
    which is how group matches are scored; without it such a match has no score.
    """
    regular = vint(score, f"$.regularTime.{side}")
    extra = F.coalesce(vint(score, f"$.extraTime.{side}"), F.lit(0))
    played = regular + extra
    if fallback:
        return F.coalesce(played, vint(score, f"$.fullTime.{side}"))
    return played


def winner_id(winner, home_id, away_id) -> Column:
    """Team id of the declared winner; a draw, a blank or any other value gives null."""
    w = _col(winner)
    return F.when(w == "HOME_TEAM", _col(home_id)).when(w == "AWAY_TEAM", _col(away_id))


def winning_side(winner_id_col, home_id, away_id) -> Column:
    """'home' or 'away' for the side whose id won, else null."""
    w = _col(winner_id_col)
    return F.when(w == _col(home_id), F.lit("home")).when(w == _col(away_id), F.lit("away"))


def age_years(date_of_birth, as_of) -> Column:
    """Whole years completed from a birth date given as text to ``as_of``.

    A 29 February birthday is reached on 1 March in common years. Null or unreadable dates give null.
    """
    dob = F.try_to_date(_col(date_of_birth))
    return F.timestamp_diff("YEAR", dob, _col(as_of)).cast("int")


def snapshot_time(key) -> Column:
    """A snapshot key read as a timestamp without time zone; a malformed key fails the job."""
    return F.to_timestamp_ntz(_col(key), F.lit(SNAPSHOT_KEY_FORMAT))


def snapshot_instant(key) -> Column:
    """A snapshot key read as a UTC minute, independent of the session time zone; null if malformed."""
    k = _col(key)
    well_formed = k.rlike(r"^\d{4}-\d{2}-\d{2}_\d{2}-\d{2}$") & F.try_to_timestamp(k, F.lit(SNAPSHOT_KEY_FORMAT)).isNotNull()
    local = F.to_timestamp_ntz(k, F.lit(SNAPSHOT_KEY_FORMAT))
    instant = F.make_timestamp(
        F.year(local), F.month(local), F.dayofmonth(local), F.hour(local), F.minute(local), F.lit(0), F.lit("UTC")
    )
    return F.when(well_formed, instant)


def snapshot_key(ts) -> Column:
    """Format a UTC time as a snapshot key."""
    return F.date_format(_col(ts), SNAPSHOT_KEY_FORMAT)


def snapshot_day(key) -> Column:
    """The day part of a snapshot key: the text before the first '_'."""
    return F.split_part(_col(key), F.lit("_"), F.lit(1))


def whole_minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (towards minus infinity)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(60_000_000)).cast("long")


def one_decimal(x) -> Column:
    """A double shown with one decimal, its exact binary value rounded half to even, no separators."""
    return F.regexp_replace(F.format_number(_col(x).cast("double"), 1), ",", "")


def plain_int(x) -> Column:
    """An integer shown as plain decimal text."""
    return _col(x).cast("long").cast("string")
