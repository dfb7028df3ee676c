"""Scalar column expressions: time arithmetic, ratios and ids.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. None depends on the session time zone: times are computed from epoch
numbers, which keeps results identical whatever zone the caller's session uses.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# Largest epoch second that is still inside year 9999 (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECONDS = 253_402_300_799

# Widest range of epoch seconds a Spark timestamp (microseconds in a long) can hold.
TIMESTAMP_SECONDS_RANGE = (-9_223_372_036_854, 9_223_372_036_854)

# Epoch numbers at or above this are taken to be milliseconds sent by mistake
# (10^11 seconds is in year 5138).
MILLIS_THRESHOLD = 100_000_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_seconds(c: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (also before 1970)."""
    return F.floor(F.unix_micros(col(c)) / F.lit(MICROS))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; each time is floored to seconds first."""
    return floor_seconds(end) - floor_seconds(start)


def epoch_to_time(c: str | Column, unit: str = "s") -> Column:
    """Epoch number to timestamp. NULL outside years 1..9999 instead of an overflow error."""
    c = col(c)
    if unit == "s":
        ok = c.between(-62_135_596_800, MAX_EPOCH_SECONDS)
        return F.when(ok, F.timestamp_seconds(c))
    if unit == "ms":
        ok = c.between(-62_135_596_800_000, MAX_EPOCH_SECONDS * 1000 + 999)
        return F.when(ok, F.timestamp_millis(c))
    raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")


def floor_to(c: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned span of ``seconds`` holding timestamp ``c``."""
    secs = floor_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def hour_start(c: str | Column) -> Column:
    """Epoch-aligned UTC hour of a timestamp."""
    return floor_to(c, 3600)


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(floor_seconds(c) / F.lit(86400)).cast("int"))


def epoch_window_start(epoch_seconds: str | Column, size: int = 60) -> Column:
    """Start of the epoch-aligned window ``[size*floor(t/size), +size)`` of an epoch number.

    NULL when the epoch is NULL or outside the timestamp range.
    """
    e = col(epoch_seconds)
    start = F.try_subtract(e, F.pmod(e, F.lit(size)))
    lo, hi = TIMESTAMP_SECONDS_RANGE
    return F.when(start.between(lo, hi - size), F.timestamp_seconds(start))


def format_epoch_millis(c: str | Column) -> Column:
    """Milliseconds since the epoch rendered as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    seconds = F.floor(col(c) / F.lit(1000))
    day, second = F.floor(seconds / F.lit(86400)), F.pmod(seconds, F.lit(86400))
    # Put together from numbers: formatting a timestamp would go by the session's time zone.
    return F.concat_ws(" ", F.date_from_unix_date(day.cast("int")).cast("string"),
                       F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60))


def json_field(c: str | Column, path: str) -> Column:
    """One JSON path of a text column as a string."""
    return F.get_json_object(col(c), path)


def json_encode(*cols: str | Column) -> Column:
    """Serialise the given columns as one JSON object."""
    return F.to_json(F.struct(*[col(c) for c in cols]))


def click_view_ratio(clicks: str | Column, views: str | Column, integer: bool = False) -> Column:
    """Clicks per view with at least one view in the denominator.

    ``integer=True`` divides whole numbers (7 clicks and 2 views give 3); otherwise the
    result is a real number (3.5).
    """
    denom = F.greatest(col(views), F.lit(1))
    if integer:
        # Counts are non-negative, so flooring the quotient is integer division.
        return F.floor(col(clicks) / denom).cast("long")
    return col(clicks).cast("double") / denom


def estimated_distinct(c: str | Column, rsd: float) -> Column:
    """Estimated number of distinct non-NULL values, with a relative standard deviation of ``rsd``.

    The HyperLogLog sketch grows with the values it has seen, so that millions of small groups
    take little memory."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col(c), F.lit(max(4, ceil(2 * log2(1.106 / rsd))))))


def ip_digits(c: str | Column) -> Column:
    """The address with every '.' removed, read as a decimal number.

    NULL when what remains is not all digits or does not fit a bigint, so IPv6
    addresses, blanks and NULL give NULL. Different addresses may share a value.
    """
    digits = F.regexp_replace(col(c), r"\.", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("long"))


def detection_time(now: int | None = None, unit: str = "s") -> Column:
    """Detection time as an epoch number; ``now`` fixes it for reproducible runs."""
    if now is not None:
        return F.lit(int(now)).cast("long")
    ts = F.current_timestamp()
    return F.unix_seconds(ts) if unit == "s" else F.unix_millis(ts)


def stable_id(*cols: str | Column) -> Column:
    """A 64-bit id of a tuple of values, the same on every run and partitioning.

    NULL fields are marked, so ('a', NULL) and (NULL, 'a') get different ids.
    """
    parts: list[Column] = []
    for c in cols:
        c = col(c)
        parts.extend([c, c.isNull()])
    return F.xxhash64(*parts)


def md5_id(text: Column) -> Column:
    """First 15 hex digits of the MD5 of a text, read as a (non-negative) bigint."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def alert_id(ip: str | Column, window_start: str | Column) -> Column:
    """Key of an alert row: MD5 id of ``ip + '#' + window start in epoch seconds``; NULL ip is ''."""
    return md5_id(F.concat(F.coalesce(col(ip), F.lit("")), F.lit("#"),
                           floor_seconds(window_start).cast("string")))
