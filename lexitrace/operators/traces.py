"""Learning traces: the staged cohort joined to language and calendar attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrace.operators.joins import small_side
from lexitrace.operators.staging import STAGED_COLUMNS
from lexitrace.sources.calendar import CALENDAR_COLUMNS

LANGUAGE_ATTRIBUTES = ["name", "is_germanic", "is_romance"]

TRACE_COLUMNS = (
    STAGED_COLUMNS
    + [f"native_language_{a}" for a in LANGUAGE_ATTRIBUTES]
    + [f"learning_language_{a}" for a in LANGUAGE_ATTRIBUTES]
    + CALENDAR_COLUMNS[1:]
)


def language_attributes(languages: DataFrame, role: str) -> DataFrame:
    """The language dimension with columns prefixed by ``role`` (native/learning)."""
    return languages.select(
        F.col("language_code").alias(f"_{role}_code"),
        F.col("language_name").alias(f"{role}_language_name"),
        F.col("is_germanic").alias(f"{role}_language_is_germanic"),
        F.col("is_romance").alias(f"{role}_language_is_romance"),
    )


def with_language(df: DataFrame, languages: DataFrame, role: str = "native", broadcast: bool = False) -> DataFrame:
    """Inner-join the language attributes of ``<role>_language``.

    Codes compare exactly; unmatched and NULL codes drop out.  The dimension
    is prefixed first, so the same table can be joined in both roles.  By
    default Spark picks the join from the dimension's size (a broadcast for
    a small table, a shuffle join past ``spark.sql.autoBroadcastJoinThreshold``);
    ``broadcast=True`` counts its rows first and broadcasts if they are few.
    """
    dim = language_attributes(languages, role)
    if broadcast:
        dim = small_side(dim)
    code = f"_{role}_code"
    return df.join(dim, df[f"{role}_language"] == dim[code], "inner").drop(code)


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner-join calendar attributes on ``created_date``; also a date-range filter.

    The calendar's size is bounded by its date range, so it is broadcast.
    """
    joined = df.join(F.broadcast(calendar), df["created_date"] == calendar["date_day"], "inner")
    return joined.drop("date_day")


def learning_traces(
    staged: DataFrame, languages: DataFrame, calendar: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """The 42-column wide table every mart reads, plus any ``keep`` columns of ``staged``.

    The language dimension is joined in both roles; Spark broadcasts it when
    its size estimate is below the broadcast threshold, which a language
    table always is, and shuffles otherwise, without an extra counting job.
    """
    traces = (
        staged.transform(lambda d: with_language(d, languages, "native"))
        .transform(lambda d: with_language(d, languages, "learning"))
        .transform(lambda d: with_calendar(d, calendar))
    )
    return traces.select(*TRACE_COLUMNS, *keep)


def learning_traces_sql(native: str | None = "en", start: str = "2013-01-01", end: str = "2013-12-31") -> str:
    """The learning traces in DuckDB SQL over ``practice_log`` and ``languages`` views."""
    from lexitrace.operators.staging import staged_log_sql
    from lexitrace.sources.calendar import date_dimension_sql

    return f"""
SELECT s.*,
    n.language_name AS native_language_name,
    n.is_germanic AS native_language_is_germanic,
    n.is_romance AS native_language_is_romance,
    l.language_name AS learning_language_name,
    l.is_germanic AS learning_language_is_germanic,
    l.is_romance AS learning_language_is_romance,
    c.* EXCLUDE (date_day)
FROM ({staged_log_sql(native)}) AS s
JOIN languages AS n ON s.native_language = n.language_code
JOIN languages AS l ON s.learning_language = l.language_code
JOIN ({date_dimension_sql(start, end)}) AS c ON s.created_date = c.date_day
"""


LEARNING_TRACES_SQL = learning_traces_sql()
