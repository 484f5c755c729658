"""Event time parsing and filtering. All functions use UTC, regardless of the session time zone."""

import calendar
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    lpad,
    regexp_extract,
    timestamp_seconds,
    unix_date,
    when,
)

from wildtally.functions.columns import evaluate_once
from wildtally.rules import FIRST_YEAR, LAST_YEAR, RECENT_MONTHS

FULL_ISO_8601 = (
    r"^\d\d\d\d-\d\d-\d\d(?:T\d\d:\d\d(?::\d\d(?:\.\d\d\d)?)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
# Dates with only year or month precision are imputed to the middle of that period.
MID_YEAR_MONTH = 6
MID_MONTH_DAY = 15


def parse_event_time(col_name: str) -> Column:
    """Parse full ISO 8601 strings in ``col_name`` as timestamps, returning null for anything else.

    Spark's cast is too lenient (it reads ``2019`` as January 1), requires seconds before an offset and
    applies the session time zone. The format is therefore validated first, and the string length determines
    which missing parts to add.
    """
    return expr(f"""
        CASE WHEN {col_name} RLIKE r'{FULL_ISO_8601}' THEN try_cast(
            CASE WHEN octet_length({col_name}) = 10 THEN concat({col_name}, 'T00:00:00Z')
                 WHEN octet_length({col_name}) = 16 THEN concat({col_name}, ':00Z')
                 WHEN octet_length({col_name}) IN (19, 23) THEN concat({col_name}, 'Z')
                 WHEN octet_length({col_name}) IN (17, 22) THEN overlay({col_name} PLACING ':00' FROM 17 FOR 0)
                 ELSE {col_name}
            END AS timestamp_ltz)
        END""")


def to_iso_text(col_name: str, date_format: str) -> Column:
    """Convert strings in a format such as ``DD/MM/YYYY hh:mm`` to full ISO 8601 in UTC.

    Each format letter matches one digit, except that a single ``D``, ``M`` or ``h`` matches one or two. Other
    characters match literally. Returns null unless the entire string matches and is a valid date.
    """
    parts = re.split("(YYYY|MM?|DD?|hh?|mm|ss)", date_format)
    fields = [part[0] for part in parts[1::2]]
    if len(set(fields)) < len(fields) or not set(fields) >= set("YMD"):
        raise ValueError(
            f"Expected YYYY, MM and DD, and no part twice, in the date format {date_format!r}"
        )
    parts[0::2] = map(re.escape, parts[0::2])
    parts[1::2] = (
        f"([0-9]{{{len(part)},{max(len(part), 2)}}})" for part in parts[1::2]
    )
    pattern = rf"^{''.join(parts)}\z"

    def extract_field(field: str) -> Column:
        digits = (
            regexp_extract(col_name, pattern, fields.index(field) + 1)
            if field in fields
            else lit("")
        )
        return lpad(digits, 4 if field == "Y" else 2, "0")

    iso_text = when(
        col(col_name).rlike(pattern),
        format_string("%s-%s-%sT%s:%s:%sZ", *map(extract_field, "YMDhms")),
    )
    return when(iso_text.try_cast("timestamp_ltz").isNotNull(), iso_text)


def recover_dates(sightings: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Convert each non-ISO ``event_date`` using the first match in ``date_formats`` (see ``to_iso_text``).

    The raw value is preserved in ``verbatim_event_date``. ``date_format`` is ``iso``, the format used, or ``none``.
    """
    iso_by_format = {
        "iso": when(parse_event_time("event_date").isNotNull(), col("event_date"))
    }
    iso_by_format |= {
        date_format: to_iso_text("event_date", date_format)
        for date_format in date_formats
    }
    matched_format = coalesce(
        *(when(iso.isNotNull(), fmt) for fmt, iso in iso_by_format.items()), lit("none")
    )
    candidates = (
        when(col("date_format") == fmt, iso_by_format[fmt]) for fmt in date_formats
    )
    recovered_date = coalesce(*candidates, "event_date")
    with_format_df = sightings.withColumns(
        {"verbatim_event_date": col("event_date"), "date_format": matched_format}
    )
    return with_format_df.withColumn("event_date", recovered_date)


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of ``timestamp_col``."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})))"
    )


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_seconds(unix_date(lit(day)).cast("long") * SECONDS_PER_DAY)


def date_from_parts(
    year: str = "event_year", month: str = "event_month", day: str = "event_day"
) -> Column:
    """Build a date from three numeric columns, imputing a missing month or day. Returns null if invalid."""
    month = f"coalesce(nanvl({month}, NULL), {MID_YEAR_MONTH})"
    day = f"coalesce(nanvl({day}, NULL), {MID_MONTH_DAY})"
    parts_are_valid = " AND ".join(
        f"{part} >= 1 AND {part} <= {max_value} AND {part} % 1 = 0"
        for part, max_value in ((year, 9999), (month, 12), (day, 31))
    )
    date_text = f"concat_ws('-', lpad(string(int({year})), 4, '0'), string(int({month})), string(int({day})))"
    return expr(f"CASE WHEN {parts_are_valid} THEN try_cast({date_text} AS date) END")


def today() -> date:
    return datetime.now(UTC).date()


def recent_cutoff(as_of: date, months: int = RECENT_MONTHS) -> date:
    """Return the date ``months`` calendar months before ``as_of``, clamped to the last day of that month."""
    year, month_index = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(as_of.day, calendar.monthrange(year, month)[1]))


def with_event_time(sightings: DataFrame) -> DataFrame:
    """Add ``seen_at``, the parsed ``event_date``, and ``seen_on``, its UTC date. Both are null if parsing fails."""
    parsed_df = sightings.withColumn(
        "seen_at", evaluate_once(parse_event_time("event_date"))
    )
    return parsed_df.withColumn("seen_on", utc_day("seen_at"))


def filter_by_date_range(
    sightings: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter sightings to UTC dates from ``first`` to ``last`` inclusive, adding ``seen_at`` and ``seen_on``.

    A UTC offset shifts a timestamp by less than a day, so the raw string is prefiltered with slightly wider
    bounds. That predicate is pushed down to the file scan, and the rows it rejects are never parsed.
    """
    pushdown_filters = ["event_date IS NOT NULL"]
    exact_filters = ["seen_at IS NOT NULL"]
    if first:
        pushdown_filters.append(f"event_date >= '{first - timedelta(days=1)}'")
        exact_filters.append(f"seen_on >= DATE '{first}'")
    if last:
        pushdown_filters.append(f"event_date < '{last + timedelta(days=2)}'")
        exact_filters.append(f"seen_on <= DATE '{last}'")
    return with_event_time(sightings.filter(" AND ".join(pushdown_filters))).filter(
        " AND ".join(exact_filters)
    )


def filter_by_year_range(
    sightings: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Filter sightings to an inclusive range of UTC years, adding ``seen_at``, ``seen_on`` and ``survey_year``."""
    filtered_df = filter_by_date_range(
        sightings, date(first_year, 1, 1), date(last_year, 12, 31)
    )
    return filtered_df.withColumn("survey_year", F.year("seen_on"))
