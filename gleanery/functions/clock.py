"""Date, market local time and trading calendar expressions.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions import ColumnOrName, as_column
from gleanery.functions.text import regexp_extract_or_null

# The market is in Kathmandu and trades Sunday to Thursday, during hours 11 through 15 local time.
# Captures are scheduled at minute 5 of each of those hours.
LOCAL_OFFSET = timedelta(hours=5, minutes=45)
LOCAL_ZONE = timezone(LOCAL_OFFSET)
TRADING_DAYS_PER_WEEK = 5
FIRST_HOUR, LAST_HOUR = 11, 15
SCHEDULED_MINUTE = 5

# A record is late if it arrives more than this long after it was captured.
LATE_ARRIVAL_THRESHOLD = timedelta(seconds=60)

_SLOTS_PER_DAY = LAST_HOUR - FIRST_HOUR + 1
_SLOTS_PER_WEEK = _SLOTS_PER_DAY * TRADING_DAYS_PER_WEEK
_HOURS_PER_WEEK = 7 * 24


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so every evaluation of the plan sees the same value."""
    return F.expr(f"TIMESTAMP_NTZ'{datetime.now(timezone.utc).replace(tzinfo=None)}'")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format; return null if it is malformed or invalid."""
    return regexp_extract_or_null(
        text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    ).try_cast("date")


def local_time(ts: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the market's local time."""
    return as_column(ts) + interval(LOCAL_OFFSET)


def local_date(ts: ColumnOrName) -> Column:
    """Return the market's local date for a UTC timestamp."""
    return local_time(ts).cast("date")


def truncate_to_local_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its local hour, expressed in UTC."""
    return _epoch_midnight() + interval(timedelta(hours=1)) * time_bucket(
        ts, timedelta(hours=1)
    )


def is_market_open(ts: ColumnOrName) -> Column:
    """Return whether the timestamp falls within trading hours."""
    hour_of_week = F.pmod(time_bucket(ts, timedelta(hours=1)), F.lit(_HOURS_PER_WEEK))
    open_hours = tuple(
        24 * day + hour
        for day in range(TRADING_DAYS_PER_WEEK)
        for hour in range(FIRST_HOUR, LAST_HOUR + 1)
    )
    return F.array_contains(F.expr(f"array{open_hours}"), hour_of_week)


def is_scheduled_minute(ts: ColumnOrName) -> Column:
    """Return whether the timestamp falls within a scheduled capture minute."""
    return is_market_open(ts) & (F.minute(local_time(ts)) == SCHEDULED_MINUTE)


def is_late(captured_at: ColumnOrName, received_at: ColumnOrName) -> Column:
    """Return whether the delay between capture and arrival exceeds ``LATE_ARRIVAL_THRESHOLD``."""
    return as_column(received_at) - as_column(captured_at) > interval(
        LATE_ARRIVAL_THRESHOLD
    )


def count_whole_intervals(
    start: ColumnOrName, end: ColumnOrName, duration: timedelta
) -> Column:
    """Count the whole intervals of ``duration`` between two timestamps; negative if ``end`` precedes ``start``."""
    return F.call_function("div", as_column(end) - as_column(start), interval(duration))


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the time bucket containing the timestamp. Buckets are aligned to local midnight."""
    return count_whole_intervals(_epoch_midnight(), ts, width)


def floor_slot_index(ts: ColumnOrName) -> Column:
    """Return the index of the last scheduled capture slot at or before the timestamp.

    Slot indexes are consecutive, so a range of indexes skips nights and weekends.
    """
    hours = count_whole_intervals(_first_slot_timestamp(), ts, timedelta(hours=1))
    week, hour_of_week = _divmod(hours, _HOURS_PER_WEEK)
    day, hour = _divmod(hour_of_week, 24)
    slot_of_week = day * _SLOTS_PER_DAY + F.least(hour, F.lit(_SLOTS_PER_DAY - 1))
    return week * _SLOTS_PER_WEEK + F.least(slot_of_week, F.lit(_SLOTS_PER_WEEK - 1))


def ceil_slot_index(ts: ColumnOrName) -> Column:
    """Return the index of the first scheduled capture slot at or after the timestamp."""
    return floor_slot_index(as_column(ts) - interval(timedelta(microseconds=1))) + 1


def slot_timestamp(slot_index: ColumnOrName) -> Column:
    """Return the scheduled capture timestamp for a slot index."""
    week, slot_of_week = _divmod(slot_index, _SLOTS_PER_WEEK)
    day, hour = _divmod(slot_of_week, _SLOTS_PER_DAY)
    return _first_slot_timestamp() + interval(timedelta(hours=1)) * (
        week * _HOURS_PER_WEEK + day * 24 + hour
    )


def _epoch_midnight() -> Column:
    """Return the epoch: local midnight on a Sunday early enough that offsets from it are never negative."""
    return F.expr(
        f"TIMESTAMP_NTZ'0000-12-24 00:00:00' - INTERVAL {LOCAL_OFFSET.seconds} SECONDS"
    )


def _first_slot_timestamp() -> Column:
    return _epoch_midnight() + interval(
        timedelta(hours=FIRST_HOUR, minutes=SCHEDULED_MINUTE)
    )


def _divmod(dividend: ColumnOrName, divisor: int) -> tuple[Column, Column]:
    return F.call_function("div", dividend, F.lit(divisor)), F.pmod(
        dividend, F.lit(divisor)
    )
