"""Time helpers that do not depend on the session time zone.

All instants are epoch milliseconds (``long``) or ``timestamp`` values built from
them with ``timestamp_millis``. Local calendar fields are taken from a
``timestamp_ntz`` wall time produced by ``convert_timezone``, so results are the
same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# The years 1 to 9999: a record key can hold any 64-bit number, a calendar cannot.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def in_calendar(ts_ms: Column) -> Column:
    """Epoch milliseconds that name a calendar time; null for any other number."""
    return F.when(ts_ms.between(FIRST_MS, LAST_MS), ts_ms)


def to_timestamp(ts_ms: Column) -> Column:
    """Epoch milliseconds as a timestamp instant; null outside the calendar."""
    return F.timestamp_millis(in_calendar(ts_ms))


def utc_wall(ts_ms: Column) -> Column:
    """UTC wall time of an instant as ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", in_calendar(ts_ms), epoch)


def local_wall(ts_ms: Column, tz: Column) -> Column:
    """Wall time of an instant in zone ``tz`` as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), tz, utc_wall(ts_ms))


def utc_date(ts_ms: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(in_calendar(ts_ms) / F.lit(DAY_MS)).cast("int"))


def floor_ms(ts_ms: Column, step_ms: int) -> Column:
    """Round an instant down to a multiple of ``step_ms`` since the epoch."""
    return ts_ms - F.pmod(ts_ms, F.lit(step_ms))


def utc_hour_start(ts_ms: Column) -> Column:
    """The UTC hour an instant falls in, as a timestamp."""
    return F.timestamp_millis(floor_ms(in_calendar(ts_ms), HOUR_MS))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp instant (truncating sub-millisecond parts)."""
    return F.unix_millis(ts)


def millis_between(earlier: Column, later: Column) -> Column:
    """``later - earlier``; a difference beyond a long is held at the greatest or least one."""
    beyond = F.when(later > earlier, F.lit((1 << 63) - 1)).when(later < earlier, F.lit(-(1 << 63)))
    return F.coalesce(F.try_subtract(later, earlier), beyond)


def strict_wall_to_millis(stamp: Column, tz: str) -> Column:
    """Epoch ms of a ``yyyyMMddHHmmss`` wall time in zone ``tz``; null unless it is a real time.

    A wall time inside a spring-forward gap is read at the offset before the gap
    (02:30 becomes 01:30 UTC in Europe/Berlin); a repeated autumn time takes the
    earlier instant. These are the rules of ``java.time.ZonedDateTime.of``.
    """
    digits = F.coalesce(stamp.rlike("^[0-9]{14}$"), F.lit(False))

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2), F.lit(tz)
    )
    return F.when(digits, F.when(part(13, 2) < 60, F.unix_millis(ts)))
