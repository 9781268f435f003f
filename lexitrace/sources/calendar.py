"""The calendar dimension: one generated row per day of a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = "2013-01-01"
DEFAULT_END = "2013-12-31"

# A calendar is broadcast into joins; its size is bounded by this many days.
MAX_CALENDAR_DAYS = 366 * 200

CALENDAR_COLUMNS = [
    "date_day",
    "day_of_week",
    "day_of_week_name",
    "day_of_week_name_short",
    "day_of_month",
    "day_of_year",
    "week_of_year",
    "month_of_year",
    "month_name",
    "month_name_short",
    "month_start_date",
    "month_end_date",
    "year_number",
]


def calendar_days(start: str, end: str) -> int:
    """Number of days in ``[start, end)``; rejects empty or oversized ranges."""
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    if days <= 0:
        raise ValueError(f"calendar end {end} must be after start {start}")
    if days > MAX_CALENDAR_DAYS:
        raise ValueError(f"calendar range of {days} days exceeds {MAX_CALENDAR_DAYS}")
    return days


def date_dimension(
    spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """One row per day in ``[start, end)`` with weekday, week, month and year attributes.

    Weekdays count from Sunday = 1; ``week_of_year`` is the Sunday-based week
    number 0-53 (the ISO week differs).
    """
    calendar_days(start, end)
    d = F.col("date_day")
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))
        ).alias("date_day")
    )
    return days.select(
        d,
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.year(d).alias("year_number"),
    )


def date_dimension_sql(start: str = DEFAULT_START, end: str = DEFAULT_END) -> str:
    """The calendar in DuckDB SQL, for checking the Spark version."""
    return f"""
SELECT
    d AS date_day,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    strftime(d, '%A') AS day_of_week_name,
    strftime(d, '%a') AS day_of_week_name_short,
    CAST(dayofmonth(d) AS INTEGER) AS day_of_month,
    CAST(dayofyear(d) AS INTEGER) AS day_of_year,
    CAST(strftime(d, '%U') AS INTEGER) AS week_of_year,
    CAST(month(d) AS INTEGER) AS month_of_year,
    strftime(d, '%B') AS month_name,
    strftime(d, '%b') AS month_name_short,
    CAST(date_trunc('month', d) AS DATE) AS month_start_date,
    CAST(last_day(d) AS DATE) AS month_end_date,
    CAST(year(d) AS INTEGER) AS year_number
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS days
"""
