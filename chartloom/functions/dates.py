"""Parse, compare and format dates and wall-clock times.

Stored timestamps have no time zone and are never converted to instants, so results are independent of the
session time zone, even for times that fall in a daylight saving gap.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, col

# Sentinel dates the source system stores for "has not happened yet" and "was not recorded".
PENDING_DATE_SENTINEL = date(1900, 1, 1)
UNRECORDED_DATE_SENTINEL = date(1901, 1, 1)

# Earlier timestamps are treated as placeholders.
MIN_VALID_DATE = date(2000, 1, 1)

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_US_DATE_PATTERN = rf"([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR_PATTERN})"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]"


def date_literal(day: date) -> Column:
    """Return a DATE literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def _midnight_literal(day: date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def text_date(text: ColumnOrName) -> Column:
    """Parse M/d/yyyy or yyyy-MM-dd. Blank strings map to ``PENDING_DATE_SENTINEL``; null or invalid input to null."""
    trimmed = F.trim(text)
    year_first = F.regexp_replace(trimmed, _US_DATE_PATTERN, "$3-$1-$2")
    return F.when(trimmed == "", date_literal(PENDING_DATE_SENTINEL)).when(
        trimmed.rlike(rf"\A(?:{_US_DATE_PATTERN}|{_ISO_DATE_PATTERN})\z"),
        year_first.try_cast("date"),
    )


def is_valid_date(time: ColumnOrName) -> Column:
    """Return true if the timestamp is on or after ``MIN_VALID_DATE``, and so is not a placeholder."""
    return col(time) >= _midnight_literal(MIN_VALID_DATE)


def is_sentinel(time: ColumnOrName) -> Column:
    """Return true if the timestamp falls on the pending or unrecorded sentinel date."""
    return F.to_date(time).isin(
        date_literal(PENDING_DATE_SENTINEL), date_literal(UNRECORDED_DATE_SENTINEL)
    )


def first_valid_date(*timestamps: ColumnOrName) -> Column:
    """Return the date of the first non-placeholder timestamp, or null if there is none."""
    return F.coalesce(
        *[F.when(is_valid_date(time), F.to_date(time)) for time in timestamps]
    )


def is_before_date(time: ColumnOrName, day: date) -> Column:
    """Return true if the timestamp is before the start of ``day``."""
    return col(time) < _midnight_literal(day)


def is_within_dates(time: ColumnOrName, start: date, end: date) -> Column:
    """Return true within the inclusive date range. Compares the raw column to allow predicate pushdown."""
    return (col(time) >= _midnight_literal(start)) & is_before_date(
        time, end + timedelta(days=1)
    )


def iso_day(time: ColumnOrName) -> Column:
    """Format as yyyy-MM-dd."""
    return F.to_date(time).cast("string")


def format_iso_month(time: ColumnOrName) -> Column:
    """Format as yyyy-MM."""
    return F.date_format(F.to_date(time), "yyyy-MM")


def us_day(time: ColumnOrName) -> Column:
    """Format as MM/dd/yyyy."""
    return F.date_format(F.to_date(time), "MM/dd/yyyy")


def iso_moment(time: ColumnOrName) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(col(time).cast("string"), ".", 1)


def clock(time: ColumnOrName) -> Column:
    """Format the time of day as HH:mm:ss."""
    return F.substring_index(iso_moment(time), " ", -1)


def format_us_datetime(time: ColumnOrName) -> Column:
    """Format as MM/dd/yyyy HH:mm:ss."""
    return F.concat(us_day(time), F.lit(" "), clock(time))


def format_12_hour_time(time: ColumnOrName, padded: bool = False) -> Column:
    """Format the time of day like ``2:05 PM``, or ``02:05 PM`` if ``padded``."""
    hour = F.hour(time)
    hour_12 = ((hour + 11) % 12 + 1).cast("string")
    return F.concat(
        F.lpad(hour_12, 2, "0") if padded else hour_12,
        F.substring(clock(time), 3, 3),
        F.when(hour < 12, " AM").otherwise(" PM"),
    )


def minute_of_day(time: ColumnOrName) -> Column:
    """Return whole minutes since midnight."""
    return F.hour(time) * 60 + F.minute(time)


def second_of_day(time: ColumnOrName) -> Column:
    """Return whole seconds since midnight, a compact key for joining and grouping by time of day."""
    return minute_of_day(time) * 60 + F.second(time)


def format_second_of_day(seconds: ColumnOrName) -> Column:
    """Format seconds since midnight as HH:mm:ss."""
    return clock(F.timestamp_add("SECOND", seconds, _midnight_literal(MIN_VALID_DATE)))


def age_in_years(dob_text: ColumnOrName, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``. In non-leap years, a 29 February birthday falls on 1 March."""
    dob_yyyymmdd = F.date_format(text_date(dob_text), "yyyyMMdd").cast("int")
    return F.floor((int(as_of.strftime("%Y%m%d")) - dob_yyyymmdd) / 10000)


def format_age(dob_text: ColumnOrName, as_of: date) -> Column:
    """Format the age like ``37 Y``, or return null if the birth date cannot be parsed."""
    return F.concat(age_in_years(dob_text, as_of).cast("string"), F.lit(" Y"))
