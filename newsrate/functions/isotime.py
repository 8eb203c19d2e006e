"""ISO 8601 time strings to instants, as built-in expressions.

Accepted: a calendar date ``YYYY-MM-DD`` or ``YYYYMMDD``, or a week date ``YYYY-Www-D`` or
``YYYYWwwD``; optionally one separator character and a time ``HH``, ``HH:MM``, ``HH:MM:SS``,
``HHMM`` or ``HHMMSS`` with up to six fraction digits after the seconds; optionally ``Z`` or
an offset ``+HH:MM``, ``+HHMM`` or ``+HH`` (or minus). A value without an offset is UTC.
Anything else, including impossible dates and surrounding white space, gives null.

One anchored regular expression recognises the shape and, in the same pass, rewrites a
match into fixed ``|``-separated fields (groups that did not take part come out empty).
The fields are then validated and combined: ``try_to_date`` rejects 2026-02-30, and week
dates are counted from the Monday of ISO week 1. The arithmetic runs inside a
higher-order function over the split fields, so a page's several candidates share one
small expression instead of one large copy each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2})|(\d{4})-W(\d{2})-(\d)|(\d{4})W(\d{2})(\d))"
_TIME = r"(?:(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,6}))?)?|(\d{2})(\d{2})(?:(\d{2})(?:[.,](\d{1,6}))?)?|(\d{2}))"
_ZONE = r"(Z|([+-])(\d{2})(?::?(\d{2}))?)?"
ISO_PATTERN = rf"(?s)^{_DATE}(?:.{_TIME}{_ZONE})?\z"

# Fields of a match, in order: calendar year, month, day; week year, week, weekday;
# hour, minute, second, fraction; offset sign, offset hours, offset minutes.
_FIELDS = "$1$4|$2$5|$3$6|$7$10|$8$11|$9$12|$13$17$21|$14$18|$15$19|$16$20|$23|$24|$25"


def _fields(value: Column) -> Column:
    """The value's 13 fields as an array of strings, or null when the shape does not match."""
    return F.when(F.regexp_like(value, F.lit(ISO_PATTERN)), F.split(F.regexp_replace(value, ISO_PATTERN, _FIELDS), r"\|", -1))


def _instant(f: Column) -> Column:
    """The UTC instant of one array of fields from ``_fields`` (null array gives null)."""

    def part(i: int) -> Column:
        return F.when(f[i] != "", f[i])

    year, month, day = part(0), part(1), part(2)
    calendar = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")

    week_year = part(3)
    week = part(4).try_cast("int")
    weekday = part(5).try_cast("int")
    jan4 = F.try_to_date(F.concat(week_year, F.lit("-01-04")), "yyyy-MM-dd")
    dec28 = F.try_to_date(F.concat(week_year, F.lit("-12-28")), "yyyy-MM-dd")
    week1_monday = F.date_sub(jan4, F.weekday(jan4))
    week_ok = week.between(1, F.weekofyear(dec28)) & weekday.between(1, 7)
    week_date = F.when(week_ok, F.date_add(week1_monday, (week - 1) * 7 + weekday - 1))
    date = F.when(year.isNotNull(), calendar).otherwise(week_date)

    hour = F.coalesce(part(6), F.lit("00")).try_cast("int")
    minute = F.coalesce(part(7), F.lit("00")).try_cast("int")
    second = F.coalesce(part(8), F.lit("00")).try_cast("int")
    fraction = F.rpad(f[9], 6, "0").try_cast("int")
    time_ok = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)

    sign = F.when(f[10] == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.coalesce(part(11), F.lit("0")).try_cast("int")
    off_m = F.coalesce(part(12), F.lit("0")).try_cast("int")
    zone_ok = (off_h <= 23) & (off_m <= 59)
    offset_seconds = sign * (off_h * 3600 + off_m * 60)

    micros = (
        F.datediff(date, F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + hour * 3600 + minute * 60 + second - offset_seconds
    ).cast("long") * 1_000_000 + fraction
    return F.when(f.isNotNull() & date.isNotNull() & time_ok & zone_ok, F.timestamp_micros(micros))


def parse_iso_times(values: Column) -> Column:
    """Parse an array of ISO 8601 strings to an array of UTC timestamps (null where invalid)."""
    return F.transform(F.transform(values, _fields), _instant)


def parse_iso_time(value: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp; null when the value is not valid."""
    return parse_iso_times(F.array(value))[0]
