"""Column expressions for timestamps, months, fiscal years and period boundaries.

All timestamps are `timestamp_ntz`, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CITY_TIMEZONE = "America/New_York"
CALENDAR_YEAR = "YE"
FISCAL_YEAR = "YE-JUN"
FISCAL_YEAR_END_MONTH = 6

# An ISO 8601 date with optional time, fractional seconds and UTC offset.
ISO_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
)
# The month format used in the sanitation reports: `2016 / 07` or `2016 / 7`.
YEAR_MONTH_PATTERN = r"\A[0-9]{4} / (?:0?[1-9]|1[0-2])\z"

_MONTH_NAMES = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
_YEAR_END_MONTHS = {
    f"YE-{name}": number for number, name in enumerate(_MONTH_NAMES, start=1)
}
_TRUNCATION_UNITS = {"YE": "year", "QE": "quarter", "ME": "month", "W": "week"}


def to_timestamp(text: Column, zone: str = "UTC") -> Column:
    """Parse ISO 8601 `text` as local time in `zone`, returning null for invalid input.

    Values without a UTC offset are not converted.
    """
    suffix = F.substr(text, F.lit(len("YYYY-MM-DDThh:mm:ss") + 1))
    source_zone = F.ltrim(suffix, F.lit(".0123456789"))
    timestamp = F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    return F.when(source_zone == "", timestamp).otherwise(
        F.convert_timezone(source_zone, F.lit(zone), timestamp)
    )


def to_local_date(text: Column, zone: str = CITY_TIMEZONE) -> Column:
    """Parse ISO 8601 `text` and return the local date in `zone`."""
    return to_timestamp(text, zone).cast("date")


def utc_to_local_date(utc_time: Column, zone: str = CITY_TIMEZONE) -> Column:
    """Convert a UTC timestamp to the local date in `zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time).cast("date")


def to_month(text: Column) -> Column:
    """Parse a month such as `2016 / 07` to its first day, returning null for other formats."""
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 8, 2).try_cast("int")
    return F.make_date(F.when(text.rlike(YEAR_MONTH_PATTERN), year), month, F.lit(1))


def to_month_index(date: Column) -> Column:
    """Return a sequential month index for `date`, where consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def fiscal_year(date: Column, end_month: int = FISCAL_YEAR_END_MONTH) -> Column:
    """Return the fiscal year of `date`, labelled by the calendar year in which it ends."""
    return F.year(F.add_months(date, 12 - end_month))


def previous_period_end(date: Column, frequency: str) -> Column:
    """Return the latest period end strictly before `date`. A period ending on `date` is still open.

    `frequency` is `YE` (calendar year), `YE-JAN` to `YE-DEC` (a year ending in that month), `QE`
    (quarter), `ME` (month), `W` (week ending on Sunday) or `D` (day).
    """
    if frequency in _YEAR_END_MONTHS:
        end_month = _YEAR_END_MONTHS[frequency]
        open_period_start = F.add_months(
            F.trunc(F.add_months(date, -end_month), "year"), end_month
        )
    elif frequency in _TRUNCATION_UNITS:
        open_period_start = F.trunc(date, _TRUNCATION_UNITS[frequency])
    elif frequency == "D":
        open_period_start = date
    else:
        raise ValueError(f"Unknown frequency {frequency!r}")
    return F.date_sub(open_period_start, 1)


def year_end(year: Column) -> Column:
    """Return 31 December of `year`."""
    return F.make_date(year, F.lit(12), F.lit(31))
