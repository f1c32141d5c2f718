"""Calendar and time-of-day expressions.

All of them work on wall-clock values (``DATE`` and ``TIMESTAMP_NTZ``) without
consulting the session time zone, so results do not depend on where a job runs.
Unparsable text gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterhours import presets

WEEKDAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to DATE; bad or empty text gives NULL."""
    return F.try_to_date(_col(c), fmt)


def parse_month_day_year_time(c) -> Column:
    """``M/d/yyyy H:mm`` text to TIMESTAMP_NTZ; bad or empty text gives NULL."""
    s = F.trim(_col(c))
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
    ok = s.rlike(pattern)

    def part(i: int) -> Column:
        return F.regexp_extract(s, pattern, i).cast("int")

    return F.when(
        ok,
        F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0)),
    )


def clock_hour(c) -> Column:
    """Hour of an ``HH:MM:SS`` clock string: the integer before the first colon."""
    return F.regexp_extract(_col(c), r"^\s*(\d+)", 1).try_cast("int")


def week_of_year(c) -> Column:
    """Seven-day blocks counted from 1 January (1..53), not ISO weeks."""
    return (F.floor((F.dayofyear(_col(c)) - 1) / 7) + 1).cast("int")


def weekday_label(c) -> Column:
    """``Sun`` .. ``Sat`` of a date or timestamp."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    day = F.dayofweek(_col(c))
    # Guarded: a NULL index into a literal array must give NULL, not an element.
    return F.when(day.isNotNull(), F.element_at(labels, day))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    c = _col(c)
    return F.make_date(F.year(c), F.month(c), F.lit(1))


def floor_hour(c) -> Column:
    """Timestamp floored to the hour, staying wall-clock (TIMESTAMP_NTZ)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def floor_minutes(c, step: int = 15) -> Column:
    """Timestamp floored to a multiple of ``step`` minutes (TIMESTAMP_NTZ)."""
    c = _col(c)
    minute = F.minute(c) - F.pmod(F.minute(c), F.lit(step))
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), minute, F.lit(0))


def month_label(c) -> Column:
    """``MM-yyyy`` label of a date or timestamp, using the value's own year."""
    c = _col(c)
    return F.format_string("%02d-%04d", F.month(c), F.year(c))


def day_part(hour, night_from: int = 18, night_to: int = 6,
             night: str = presets.NIGHT_LABEL, day: str = presets.DAY_LABEL) -> Column:
    """Night or day label for an hour, with a night window that wraps midnight.

    Night is ``hour >= night_from or hour <= night_to``; a missing hour gives NULL.
    With the defaults night is 18:00 to 06:59.
    """
    h = _col(hour)
    is_night = (h >= night_from) | (h <= night_to)
    return F.when(is_night, F.lit(night)).when(~is_night, F.lit(day))


def is_night_hour(hour, night_from: int = 18, night_to: int = 6) -> Column:
    h = _col(hour)
    return (h >= night_from) | (h <= night_to)


def day_type(c, weekend=("Fri", "Sat", "Sun")) -> Column:
    """``Weekend`` for the given weekdays, else ``Weekday`` (from a date or timestamp)."""
    return F.when(weekday_label(c).isin(*weekend), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def timestamp_at_midnight(date_col) -> Column:
    """A DATE as TIMESTAMP_NTZ at 00:00."""
    d = _col(date_col)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0))
