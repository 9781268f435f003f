"""Data-quality audits of the log and lookups, and accounting of what the refresh drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrace.functions import features as fx
from lexitrace.operators.joins import small_side
from lexitrace.operators.quality import Check, check_summary
from lexitrace.operators.series import neighbour_values
from lexitrace.operators.staging import SERIES_KEYS, SERIES_ORDER, series_bucket
from lexitrace.sources.calendar import DEFAULT_END, DEFAULT_START, calendar_days
from lexitrace.sources.tables import PRACTICE_LOG_COLUMNS

# The project's declared column checks on its lookups and seeds.
DEFAULT_CHECKS = [
    Check("lexeme_modifiers", "modifier_code", "not_null"),
    Check("lexeme_modifiers", "modifier_category", "not_null"),
    Check("lexeme_modifiers", "modifier_detail", "not_null"),
    Check("lexeme_modifiers", "modifier_code", "unique"),
    Check("parts_of_speech", "pos_code", "not_null"),
    Check("parts_of_speech", "pos_category", "not_null"),
    Check("parts_of_speech", "pos_detail", "not_null"),
    Check("parts_of_speech", "pos_code", "unique"),
    Check("parts_of_speech", "pos_category", "accepted_values", ("POS",)),
    Check("languages", "language_code", "not_null"),
    Check("languages", "language_name", "not_null"),
    Check("languages", "is_germanic", "not_null"),
    Check("languages", "is_romance", "not_null"),
    Check("languages", "language_code", "unique"),
    Check("languages", "language_name", "unique"),
    Check("languages", "is_germanic", "unique"),
    Check("languages", "is_romance", "unique"),
    Check("languages", "is_germanic", "accepted_values", (True, False)),
    Check("languages", "is_romance", "accepted_values", (True, False)),
    Check("language_distances", "language_pair_code", "not_null"),
    Check("language_distances", "source_language", "not_null"),
    Check("language_distances", "target_language", "not_null"),
    Check("language_distances", "lexical_distance", "not_null"),
    Check("language_distances", "phonological_distance", "not_null"),
    Check("language_distances", "language_pair_code", "unique"),
]


def quality_report(tables: dict[str, DataFrame], checks=DEFAULT_CHECKS) -> DataFrame:
    """The declared checks as (table, column, check, failures, passed) rows; never raises."""
    return check_summary(tables, checks)


def repeated_trace_ids(staged: DataFrame) -> DataFrame:
    """Every staged ``trace_id`` occurring more than once, with how many distinct
    practice times collide under it (above 1: separate practices, not repeats)."""
    return (
        staged.where(F.col("trace_id").isNotNull())
        .groupBy("trace_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("created_at").alias("distinct_times"),
        )
        .where(F.col("occurrences") > 1)
    )


def unexpected_language_codes(log: DataFrame, languages: DataFrame) -> DataFrame:
    """Language codes in the log that match no language code exactly, with row counts.

    Counts are aggregated per distinct code first, so the anti-join against
    the dimension touches only distinct values.
    """
    stacked = log.selectExpr(
        "stack(2, 'learning_language', learning_language, 'ui_language', ui_language) AS (column_name, value)"
    ).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    codes = small_side(languages.select(F.col("language_code").alias("value")).where(F.col("value").isNotNull()))
    return counts.join(codes, "value", "left_anti").select("column_name", "value", "rows")


# Row rules of the practice log, by name.  A rule on NULL values does not fire
# (except ``missing_key``, which is about NULLs).
def _rules():
    c = F.col
    return {
        "history_counts": (c("history_seen") < 0) | (c("history_correct") < 0) | (c("history_correct") > c("history_seen")),
        "missing_key": c("user_id").isNull() | c("lexeme_id").isNull() | c("timestamp").isNull(),
        "negative_lag": c("delta") < 0,
        "recall_range": (c("p_recall") < 0) | (c("p_recall") > 1),
        "session_counts": (c("session_seen") < 0) | (c("session_correct") < 0) | (c("session_correct") > c("session_seen")),
    }


def failed_rules(df: DataFrame) -> DataFrame:
    """Add ``failed_rules``: names of the broken row rules, sorted, no repeats."""
    rules = _rules()
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(rules.items())])
    return df.withColumn("failed_rules", F.array_compact(names))


def validate_practice_rows(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into (quarantined rows with ``failed_rules``, valid rows)."""
    checked = failed_rules(log)
    broken = F.size("failed_rules") > 0
    return checked.where(broken), checked.where(~broken).drop("failed_rules")


def lag_consistency(log: DataFrame) -> DataFrame:
    """Per learning language: practices with a previous practice of the same
    learner and word, how many of them record a lag equal to the time since it,
    and how many are first practices."""
    rows = log.where(
        F.col("user_id").isNotNull() & F.col("lexeme_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    with_prev = neighbour_values(
        rows, SERIES_KEYS, SERIES_ORDER, ["timestamp"], series_bucket(), direction="previous", prefix="prev_"
    )
    has_prev = F.col("prev__exists")
    consistent = has_prev & (F.col("delta") == F.col("timestamp") - F.col("prev_timestamp"))
    return with_prev.groupBy("learning_language").agg(
        F.count_if(has_prev).alias("with_previous"),
        F.count_if(F.coalesce(consistent, F.lit(False))).alias("consistent"),
        F.count_if(~has_prev).alias("first_rows"),
    )


def _code_flags(log: DataFrame, languages: DataFrame) -> DataFrame:
    """The log with ``_native_known`` and ``_learning_known``: whether each code
    equals some language code exactly."""
    codes = small_side(languages.select("language_code").where(F.col("language_code").isNotNull()).distinct())
    native = codes.select(F.col("language_code").alias("_native_code"))
    learning = codes.select(F.col("language_code").alias("_learning_code"))
    return (
        log.join(native, log["ui_language"] == native["_native_code"], "left")
        .join(learning, log["learning_language"] == learning["_learning_code"], "left")
        .withColumn("_native_known", F.col("_native_code").isNotNull())
        .withColumn("_learning_known", F.col("_learning_code").isNotNull())
        .drop("_native_code", "_learning_code")
    )


def refresh_row_audit(
    log: DataFrame, languages: DataFrame, native: str = "en", start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Rows surviving each refresh stage, from the raw log to the learning traces.

    All five counts come from one pass over the log.
    """
    calendar_days(start, end)
    flagged = _code_flags(log, languages)
    date = fx.created_date(fx.created_at("timestamp"))
    in_cohort = F.col("ui_language") == F.lit(native)
    both = in_cohort & F.col("_native_known") & F.col("_learning_known")
    in_calendar = (date >= F.to_date(F.lit(start))) & (date < F.to_date(F.lit(end)))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(in_cohort).alias("s2"),
        F.count_if(in_cohort & F.col("_native_known")).alias("s3"),
        F.count_if(both).alias("s4"),
        F.count_if(both & F.coalesce(in_calendar, F.lit(False))).alias("s5"),
    )
    return counts.selectExpr(
        "stack(5, 1, 'raw', s1, 2, 'native_filter', s2, 3, 'native_language_join', s3, "
        "4, 'learning_language_join', s4, 5, 'calendar_join', s5) AS (stage_no, stage, rows)"
    ).select(F.col("stage_no").cast("int"), "stage", F.col("rows").cast("long"))


def calendar_misses(
    log: DataFrame, languages: DataFrame, native: str = "en", start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Practice dates of the cohort that the calendar range leaves out, with row counts."""
    calendar_days(start, end)
    flagged = _code_flags(log.where(F.col("ui_language") == F.lit(native)), languages)
    dated = flagged.where(F.col("_native_known") & F.col("_learning_known")).select(
        fx.created_date(fx.created_at("timestamp")).alias("created_date")
    )
    d = F.col("created_date")
    outside = d.isNull() | (d < F.to_date(F.lit(start))) | (d >= F.to_date(F.lit(end)))
    return dated.where(outside).groupBy("created_date").agg(F.count(F.lit(1)).alias("rows"))


def null_counts_columns() -> list[str]:
    return list(PRACTICE_LOG_COLUMNS)


# DuckDB SQL of the audits, used to check them.
def _not_null_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}")


def _unique_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}', '{column}', 'unique', count(*) FROM "
            f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")


def _accepted_sql(table: str, column: str, values: str) -> str:
    return (f"SELECT '{table}', '{column}', 'accepted_values', count(DISTINCT {column}) FROM {table} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN ({values})")


def _check_sql(c: Check) -> str:
    if c.check_name == "not_null":
        return _not_null_sql(c.table_name, c.column_name)
    if c.check_name == "unique":
        return _unique_sql(c.table_name, c.column_name)
    values = ", ".join(f"'{v}'" if isinstance(v, str) else str(v).lower() for v in c.values)
    return _accepted_sql(c.table_name, c.column_name, values)


QUALITY_REPORT_SQL = (
    "SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM ("
    + "\nUNION ALL\n".join(_check_sql(c) for c in DEFAULT_CHECKS)
    + ")"
)

NULL_COUNTS_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
    f"count(*) AS total_rows, count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_share FROM practice_log"
    for c in PRACTICE_LOG_COLUMNS
)

REPEATED_TRACE_IDS_SQL = """
SELECT user_id || lexeme_id || CAST(delta AS VARCHAR) AS trace_id, count(*) AS occurrences,
    count(DISTINCT "timestamp") AS distinct_times
FROM practice_log WHERE ui_language = 'en' AND user_id || lexeme_id || CAST(delta AS VARCHAR) IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

UNEXPECTED_LANGUAGE_CODES_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
    SELECT 'learning_language' AS column_name, learning_language AS value FROM practice_log
    UNION ALL SELECT 'ui_language', ui_language FROM practice_log) AS s
WHERE value IS NOT NULL AND value NOT IN (SELECT language_code FROM languages WHERE language_code IS NOT NULL)
GROUP BY 1, 2"""

VALIDATE_PRACTICE_ROWS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN history_seen < 0 OR history_correct < 0 OR history_correct > history_seen THEN 'history_counts' END,
      CASE WHEN user_id IS NULL OR lexeme_id IS NULL OR "timestamp" IS NULL THEN 'missing_key' END,
      CASE WHEN delta < 0 THEN 'negative_lag' END,
      CASE WHEN p_recall < 0 OR p_recall > 1 THEN 'recall_range' END,
      CASE WHEN session_seen < 0 OR session_correct < 0 OR session_correct > session_seen THEN 'session_counts' END
  ], lambda x: x IS NOT NULL) AS failed_rules FROM practice_log)
WHERE len(failed_rules) > 0"""

LAG_CONSISTENCY_SQL = """
WITH r AS (SELECT *, lag("timestamp") OVER (
        PARTITION BY user_id, lexeme_id
        ORDER BY "timestamp" NULLS FIRST, history_seen NULLS FIRST, p_recall NULLS FIRST,
                 delta NULLS FIRST, learning_language NULLS FIRST, ui_language NULLS FIRST,
                 lexeme_string NULLS FIRST, history_correct NULLS FIRST,
                 session_seen NULLS FIRST, session_correct NULLS FIRST) AS prev_ts,
    row_number() OVER (PARTITION BY user_id, lexeme_id ORDER BY "timestamp") AS k
  FROM practice_log WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT learning_language, count(*) FILTER (WHERE k > 1) AS with_previous,
    count(*) FILTER (WHERE k > 1 AND delta = "timestamp" - prev_ts) AS consistent,
    count(*) FILTER (WHERE k = 1) AS first_rows
FROM r GROUP BY 1"""

REFRESH_ROW_AUDIT_SQL = """
WITH f AS (SELECT *, ui_language IN (SELECT language_code FROM languages) AS nk,
                  learning_language IN (SELECT language_code FROM languages) AS lk,
                  CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS d FROM practice_log),
c AS (SELECT count(*) AS s1, count(*) FILTER (WHERE ui_language = 'en') AS s2,
             count(*) FILTER (WHERE ui_language = 'en' AND nk) AS s3,
             count(*) FILTER (WHERE ui_language = 'en' AND nk AND lk) AS s4,
             count(*) FILTER (WHERE ui_language = 'en' AND nk AND lk
                              AND d >= DATE '2013-01-01' AND d < DATE '2013-12-31') AS s5 FROM f)
SELECT 1 AS stage_no, 'raw' AS stage, s1 AS rows FROM c
UNION ALL SELECT 2, 'native_filter', s2 FROM c
UNION ALL SELECT 3, 'native_language_join', s3 FROM c
UNION ALL SELECT 4, 'learning_language_join', s4 FROM c
UNION ALL SELECT 5, 'calendar_join', s5 FROM c"""

CALENDAR_MISSES_SQL = """
SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS created_date, count(*) AS rows
FROM practice_log
WHERE ui_language = 'en' AND ui_language IN (SELECT language_code FROM languages)
  AND learning_language IN (SELECT language_code FROM languages)
  AND ("timestamp" IS NULL OR CAST(make_timestamp("timestamp" * 1000000) AS DATE) NOT BETWEEN DATE '2013-01-01' AND DATE '2013-12-30')
GROUP BY 1"""

REPEATED_PRACTICE_ROWS_SQL = f"""
SELECT {', '.join(f'"{c}"' for c in PRACTICE_LOG_COLUMNS)}, count(*) AS copies
FROM practice_log GROUP BY ALL HAVING count(*) > 1"""

DEDUPE_PRACTICE_LOG_SQL = "SELECT DISTINCT * FROM practice_log"
