"""Date, time and time zone expressions.

Reports have minute precision, so between parsing and output, times are held as *epoch minutes*: whole minutes since
1970. Integer arithmetic is several times faster than timestamp arithmetic. Published times are TIMESTAMP_NTZ, and
unlike `date_trunc` or `timestampdiff`, nothing here depends on the session time zone.
"""

import zoneinfo
from collections.abc import Sequence
from functools import cache

from aeroclime.functions.text import parse_digits, literal

HOUR = 60
DAY = 24 * HOUR
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Start and end dates of US daylight saving time (DST). The classic tables apply them to every time zone.
US_DST_SEASONS = (("2023-03-12", "2023-11-05"), ("2024-03-10", "2024-11-03"))

Seasons = Sequence[tuple[str, str]]


def parse_compact_date(yyyymmdd: str) -> str:
    """Parse a YYYYMMDD integer as a date, or return null if it is invalid."""
    year = f"int({yyyymmdd} div 10000)"
    month = f"int({yyyymmdd} div 100) % 100"
    day = f"{yyyymmdd} % 100"
    return f"""
        CASE WHEN least({year}, {month}, {day}) < 1 OR {month} > 12 THEN NULL
             WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
             THEN make_date({year}, {month}, {day}) END"""


def parse_iso_date(text: str) -> str:
    """Parse a strict YYYY-MM-DD string as a date, or return null if it is invalid."""
    return rf"CASE WHEN {text} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z' THEN try_cast({text} AS DATE) END"


def to_epoch_minute(date: str, hhmm: str) -> str:
    """Convert a date and an HHMM integer to an epoch minute, or return null if the time is invalid."""
    minute_of_day = f"CASE WHEN {hhmm} < 2400 AND {hhmm} % 100 < 60 THEN {hhmm} div 100 * {HOUR} + {hhmm} % 100 END"
    return f"({first_minute(date)} + {minute_of_day})"


def pad_time(text: str) -> str:
    """Left-pad an HHMM string with zeros, preserving longer strings that `lpad` alone would truncate."""
    return f"if(length({text}) < 4, lpad({text}, 4, '0'), {text})"


def parse_hour(text: str) -> str:
    """Parse the HH part of an HHMM string, allowing values above 23. Return null unless both characters are digits."""
    return parse_digits(f"substr({pad_time(text)}, 1, 2)", 2, 2)


def hour_label(hour: str) -> str:
    """Format an hour from 0 to 99 as 'HH:00', or as 'NA:00' if it is null."""
    return f"concat(coalesce(lpad(CAST({hour} AS STRING), 2, '0'), 'NA'), ':00')"


def first_minute(date: str) -> str:
    """Return the epoch minute at the start of `date`."""
    return f"unix_date({date}) * {DAY}L"


def minute_to_period(minute: str, period_minutes: int) -> str:
    """Return the index since the epoch of the period of length `period_minutes` that contains `minute`."""
    return f"floor(({minute}) / {period_minutes})"


def truncate_to_hour(minute: str) -> str:
    """Truncate an epoch minute to the start of its hour."""
    return f"{minute_to_period(minute, HOUR)} * {HOUR}"


def minute_to_date(minute: str) -> str:
    """Convert an epoch minute, which may be fractional, to a date."""
    return f"date_from_unix_date(int({minute_to_period(minute, DAY)}))"


def truncate_to_month(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def minute_to_timestamp(minute: str) -> str:
    """Convert an epoch minute to a TIMESTAMP_NTZ."""
    return f"({EPOCH} + INTERVAL 60 SECONDS * ({minute}))"


def timestamp_to_seconds(timestamp: str) -> str:
    """Convert a timestamp to exact epoch seconds, including the fractional part."""
    return f"CAST({timestamp} - {EPOCH} AS DECIMAL(18, 6))"


def timestamp_to_minute(timestamp: str) -> str:
    """Convert a timestamp to an epoch minute. Inverse of `minute_to_timestamp`."""
    return f"(CAST({timestamp} - {EPOCH} AS BIGINT) div 60)"


def minute_to_instant(minute: str) -> str:
    """Convert a UTC epoch minute to the timezone-aware TIMESTAMP required for time zone conversions."""
    return f"timestamp_seconds(({minute}) * 60)"


def in_dst_season(date: str, seasons: Seasons = US_DST_SEASONS) -> str:
    """Check whether `date` falls within any DST season, bounds inclusive. Return null for a null date."""
    conditions = [
        f"{date} >= DATE {literal(start)} AND {date} <= DATE {literal(end)}"
        for start, end in seasons
    ]
    return f"({' OR '.join(conditions)})" if conditions else f"({date} <> {date})"


@cache
def _iana_zones() -> str:
    return f"split({literal(' '.join(sorted(zoneinfo.available_timezones())))}, ' ')"


def valid_zone_or_null(zone: str) -> str:
    """Return `zone` if it exactly matches an IANA time zone that Spark supports, otherwise null."""
    is_supported = f"try_make_timestamp(2000, 1, 1, 0, 0, 0, {zone}) IS NOT NULL"
    return f"CASE WHEN array_contains({_iana_zones()}, {zone}) AND {is_supported} THEN {zone} END"


def utc_to_local_minute(utc_minute: str, zone: str) -> str:
    """Convert a UTC epoch minute to the local wall-clock minute in `zone`, or return null for a null zone.

    `zone` must already be validated with `valid_zone_or_null`.
    """
    return f"(unix_seconds(from_utc_timestamp({minute_to_instant(utc_minute)}, {zone})) / 60)"
