"""Event-time parsing, formatting and UTC bucketing, independent of the session zone.

All arithmetic is on epoch seconds, so results do not change with
``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English names, as they appear in post timestamps.
WEEKDAYS = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_EVENT_TIME = (
    r"\A([A-Za-z]{3}) ([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) "
    r"([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})\z"
)


def _number(names, name):
    """Place of a three-letter name in a list, from 1; 0 for a text that is not in it."""
    at = F.instr(F.lit("".join(f" {n}" for n in names)), F.concat(F.lit(" "), F.lower(name)))
    return F.shiftright(at + 3, 2)


def parse_event_time(created_at: Column) -> Column:
    """Parse ``Thu Sep 12 03:04:05 +0000 2013`` into a UTC timestamp.

    The layout is strict: three-letter weekday and month (any case), a one- or
    two-digit day, ``HH:mm:ss``, a signed ``hhmm`` offset and a four-digit
    year, single-spaced. The date must exist and the weekday must match the
    date as written. Anything else gives null.

    One regular-expression match checks the layout; the fields are then cut out by position, those
    behind the day from the end. Filters compute every mention of a field anew, so each one is cheap
    and the date is put together from numbers, not written as text and parsed.
    """
    matched = F.coalesce(created_at.rlike(_EVENT_TIME), F.lit(False))
    number = lambda start, length: F.substring(created_at, start, length).try_cast("int")
    month = _number(MONTHS, F.substring(created_at, 5, 3))
    weekday = _number(WEEKDAYS, F.substring(created_at, 1, 3))
    second, off_h, off_m = number(-13, 2), number(-9, 2), number(-7, 2)
    sign = F.when(F.substring(created_at, -10, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    # null unless the date and the time of day exist; second 60 would count as the next minute
    local = F.unix_seconds(F.try_make_timestamp(
        number(-4, 4), month, number(9, 2), number(-19, 2), number(-16, 2), second, F.lit("UTC")))
    # 1 January 1970 was a Thursday, the fifth day of the week
    same_day = F.pmod(F.floor(local / 86400) + 4, F.lit(7)) + 1 == weekday
    valid = matched & same_day & (second < 60) & (off_h < 24) & (off_m < 60)
    return F.when(F.coalesce(valid, F.lit(False)),
                  F.timestamp_seconds(local - sign * (off_h * 3600 + off_m * 60)))


def render_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.0`` in UTC; null stays null."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    rest = secs - F.floor(secs / 86400) * 86400
    clock = F.format_string(
        "%02d:%02d:%02d.0",
        F.floor(rest / 3600).cast("int"),
        F.floor((rest % 3600) / 60).cast("int"),
        (rest % 60).cast("int"),
    )
    return F.when(ts.isNotNull(), F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), clock))


def utc_bucket(ts: Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` length holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return utc_bucket(ts, 3600)


def utc_day(ts: Column) -> Column:
    """Midnight UTC of the timestamp's day."""
    return utc_bucket(ts, 86400)


def epoch_millis_text(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp as plain decimal digits."""
    return F.unix_millis(ts).cast("string")


def utc_instant(value) -> Column:
    """A timestamp literal from a ``datetime`` or ISO text; naive values are UTC.

    Built from epoch microseconds, so it does not depend on the session zone.
    """
    import datetime as _dt

    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(round(value.timestamp() * 1_000_000))))
