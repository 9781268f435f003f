"""Column checks that run on any table: not-null, unique, accepted values.

Each check returns the rows that break it and passes when there are none.  NULLs
never fail ``unique`` or ``accepted_values``.  ``check_summary`` evaluates a
suite as one row per check, computing all checks of a table in few passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """All rows whose non-NULL value of ``col`` occurs more than once."""
    repeated = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
    return df.join(repeated.select(col), col, "left_semi").select(df.columns)


def accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL value of ``col`` is outside ``values`` (exact comparison)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_name: str  # not_null | unique | accepted_values
    values: tuple = ()


def _table_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of all checks on one table, as (table, column, check, failures) rows.

    NULL counts come from one aggregate.  Uniqueness and accepted values are
    evaluated together: the checked columns are stacked into (check, value)
    pairs, counted per distinct value in one grouped pass, and the offending
    distinct values counted per check.
    """
    spark = df.sparkSession
    parts = []
    nn = [c for c in checks if c.check_name == "not_null"]
    if nn:
        counts = df.agg(*[F.count_if(F.col(c.column_name).isNull()).alias(f"_{i}") for i, c in enumerate(nn)])
        stacked = ", ".join(
            f"'{c.table_name}', '{c.column_name}', 'not_null', _{i}" for i, c in enumerate(nn)
        )
        parts.append(
            counts.selectExpr(f"stack({len(nn)}, {stacked}) AS (table_name, column_name, check_name, failures)")
        )
    valued = [c for c in checks if c.check_name in ("unique", "accepted_values")]
    if valued:
        # One row per (check, non-NULL value).  Accepted values are matched
        # on the typed column before the values are stacked as text.
        entries = []
        for i, c in enumerate(valued):
            col = F.col(c.column_name)
            if c.check_name == "unique":
                flag = F.lit(True)
            else:
                flag = ~col.isin(list(c.values))
            entries.append(F.struct(F.lit(i).alias("check"), col.cast("string").alias("value"), flag.alias("counted")))
        pairs = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(
            F.col("value").isNotNull() & F.col("counted")
        )
        per_value = pairs.groupBy("check", "value").agg(F.count(F.lit(1)).alias("n"))
        kinds = {i: c.check_name for i, c in enumerate(valued)}
        unique_ids = [i for i, k in kinds.items() if k == "unique"]
        offending = per_value.where(~F.col("check").isin(unique_ids) | (F.col("n") > 1))
        found = offending.groupBy("check").agg(F.count(F.lit(1)).alias("failures"))
        specs = spark.createDataFrame(
            [(i, c.table_name, c.column_name, c.check_name) for i, c in enumerate(valued)],
            "check int, table_name string, column_name string, check_name string",
        )
        parts.append(
            specs.join(found, "check", "left").select(
                "table_name", "column_name", "check_name", F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_summary(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``failures`` (NULL rows, repeated values or values
    outside the list) and ``passed``.  Failures are reported, never raised."""
    results = []
    for name, df in tables.items():
        mine = [c for c in checks if c.table_name == name]
        if mine:
            results.append(_table_failures(df, mine))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        "table_name",
        "column_name",
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def failed_rows(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Every row that breaks a check, once for each check it breaks.

    ``value`` is the checked column's and ``row_values`` all of the row's, as text.
    """
    found = []
    for check in checks:
        df, column = tables[check.table_name], check.column_name
        values = (check.values,) if check.check_name == "accepted_values" else ()
        rows = {"not_null": not_null, "unique": unique, "accepted_values": accepted_values}[check.check_name](df, column, *values)
        found.append(
            rows.select(
                F.lit(check.table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(check.check_name).alias("check_name"),
                F.col(column).cast("string").alias("value"),
                F.array(*[F.col(c).cast("string") for c in df.columns]).alias("row_values"),
            )
        )
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count, row count and NULL share of each column, in one pass."""
    cols = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(
        f"stack({len(cols)}, {stacked}) AS (column_name, null_rows)", "_total AS total_rows"
    ).select(
        "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("total_rows").cast("long").alias("total_rows"),
        F.try_divide(F.col("null_rows").cast("double"), F.col("total_rows").cast("double")).alias("null_share"),
    )


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Each distinct row that occurs more than once (NULL equal to NULL), with its count."""
    cols = df.columns
    return _rows_with_copies(df).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns unchanged."""
    return _rows_with_copies(df).distinct()


def _rows_with_copies(df: DataFrame) -> DataFrame:
    """``df`` dealt out so that copies of a row meet in one task.

    Few rows have copies, so grouping them where they are read would save nothing and
    keep a whole piece of a file in memory, whose size the table's writer decides.
    """
    return df.repartition(*df.columns)
