"""Running totals and positions over ordered rows, without a task that holds a whole group.

A window with ``ORDER BY`` sends all rows of a group to one task.  Here the rows
are sorted into ranges over all groups, each range is totalled, the totals of
earlier ranges are carried forward, and only rows of one range meet in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitrace.session import compute_once

GROUP = "_group"
RANGE = "_range"


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Add, for each ``name: value`` of ``totals``, the sum of ``value`` over the
    rows of the group up to and including this one (``name``) and over the whole
    group (``name_all``).

    Rows are ordered by ``order``, nulls first.  A null in ``group`` is a group
    of its own.  Null values add nothing.  Rows that are equal in ``group`` and
    ``order`` share a task and are added up in any order, so group very common
    order values before.  The sorted rows are stored in the checkpoint folder,
    because two steps must see the same ranges.
    """
    # A struct is never null itself, so groups with nulls can be joined by it.
    keyed = df.select("*", F.struct(F.lit(0).alias("all"), *group).alias(GROUP), *[v.alias(f"_{t}") for t, v in totals.items()])
    ranges = compute_once(keyed.repartitionByRange(GROUP, *order).withColumn(RANGE, F.spark_partition_id()))
    sums = ranges.groupBy(GROUP, RANGE).agg(*[F.coalesce(F.sum(f"_{t}"), F.lit(0)).alias(f"_{t}") for t in totals])
    earlier = Window.partitionBy(GROUP).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        GROUP,
        RANGE,
        *[F.coalesce(F.sum(f"_{t}").over(earlier), F.lit(0)).alias(f"_{t}_carried") for t in totals],
        *[F.sum(f"_{t}").over(Window.partitionBy(GROUP)).alias(f"{t}_all") for t in totals],
    )
    within = Window.partitionBy(GROUP, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranges.select(*df.columns, GROUP, RANGE, *[F.coalesce(F.sum(f"_{t}").over(within), F.lit(0)).alias(t) for t in totals])
    return summed.join(carried, [GROUP, RANGE]).select(
        *df.columns, *[(F.col(t) + F.col(f"_{t}_carried")).alias(t) for t in totals], *[f"{t}_all" for t in totals]
    )


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's ``position`` in its group, from 0, and the group's ``size``."""
    counted = running_totals(df, group, order, {"_rows": F.lit(1).cast("long")})
    return counted.select(*df.columns, (F.col("_rows") - 1).alias("position"), F.col("_rows_all").alias("size"))
