"""Date, local time and daylight expressions, all independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Day names treated as the weekend, including Friday.
WEEKEND_DAYS = ("Friday", "Saturday", "Sunday")

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_TWELVE_HOUR_TIME_PATTERN = r"\A(0?[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) [AP]M\z"


def iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_local_timestamp(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def to_utc(local_timestamp: Column, zone: str) -> Column:
    """Convert a local timestamp in ``zone`` to UTC.

    Ambiguous or nonexistent times, such as at a DST transition, use the pre-transition offset.
    """
    # convert_timezone is equivalent, but re-parses both zone names for every row.
    seconds = F.unix_date(local_timestamp.cast("date")).cast("bigint") * SECONDS_PER_DAY
    seconds += _time_of_day(local_timestamp).cast("interval second").cast("bigint")
    offset = (
        F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)) - seconds
    )
    return local_timestamp + offset.cast("interval second")


def weekend_flag(day_name: Column, days: Sequence[str] = WEEKEND_DAYS) -> Column:
    """Return 1 if ``day_name`` exactly matches one of ``days``, else 0."""
    return F.when(day_name.isin(*days), 1).otherwise(0)


def clock_seconds(text: Column) -> Column:
    """Parse ``h:mm:ss AM`` or ``h:mm:ss PM`` into seconds since midnight; null if invalid."""
    hour, minute, second = (
        F.regexp_extract(text, _TWELVE_HOUR_TIME_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    pm_offset = F.when(text.endswith("PM"), 12).otherwise(0)
    return (hour % 12 + pm_offset) * 3600 + minute * 60 + second


def daylight_seconds(sunrise_second: Column, sunset_second: Column) -> Column:
    """Return the daylight duration in seconds, allowing for a sunset after midnight."""
    return F.pmod(sunset_second - sunrise_second, F.lit(SECONDS_PER_DAY))


def day_or_night(
    timestamp: Column, sunrise_second: Column, sunset_second: Column
) -> Column:
    """Classify ``timestamp`` as ``Day`` or ``Night`` by time of day; null if any input is null.

    Times strictly between sunrise and sunset are day if sunrise is earlier, and night if sunset
    is earlier (when daylight spans midnight). All other times get the opposite label.
    """
    time = _time_of_day(timestamp)
    sunrise = sunrise_second.cast("interval second")
    sunset = sunset_second.cast("interval second")
    is_between = (time > F.least(sunrise, sunset)) & (
        time < F.greatest(sunrise, sunset)
    )
    is_day = is_between == (sunrise_second <= sunset_second)
    return F.when(is_day, "Day").when(~is_day, "Night")


def _time_of_day(timestamp: Column) -> Column:
    return timestamp - timestamp.cast("date").cast("timestamp_ntz")
