"""Whole-table scaling of measures: z-score, min-max, and the two combined.

Row-level scalers compute one statistics row with a global aggregate (partial
aggregation on every task, one tiny final merge) and broadcast it back, so
fact rows never gather in a single partition.

``scaled_mean`` is the form the marts use.  Min-max rescaling after a z-score
is the same as min-max on the raw values (the z-score is an increasing affine
map that min-max cancels), and a mean commutes with an affine map, so::

    mean_g(minmax(zscore(x))) = (mean_g(x) - min(x)) / (max(x) - min(x))

One grouped scan yields each group's mean, minimum and maximum; the global
extremes come from the grouped rows, never from a second pass over the fact rows.
The grouping must have a bounded number of groups (languages, weekdays, hours).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stats_row(df: DataFrame, cols: Sequence[str], kinds: Sequence[str]) -> DataFrame:
    aggs = []
    for c in cols:
        if "mean" in kinds:
            aggs.append(F.avg(c).alias(f"_mean_{c}"))
        if "sd" in kinds:
            aggs.append(F.stddev_samp(c).alias(f"_sd_{c}"))
        if "min" in kinds:
            aggs.append(F.min(c).alias(f"_min_{c}"))
        if "max" in kinds:
            aggs.append(F.max(c).alias(f"_max_{c}"))
    return df.agg(*aggs)


def _with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    # The statistics are one row: a broadcast cross product adds them to every
    # row without moving the fact rows.
    return df.crossJoin(F.broadcast(stats))


def _minmax(x: Column, lo: Column, hi: Column) -> Column:
    # NULL for NULL input or a constant measure (hi = lo), never a division error.
    return F.try_divide(x - lo, F.when(hi != lo, hi - lo))


def zscore(df: DataFrame, cols: Sequence[str], prefix: str = "standardized_") -> DataFrame:
    """Add ``<prefix><c> = (c - mean) / sample stddev`` over the whole table.

    NULL where the value is NULL or the deviation is 0 or undefined.
    """
    out = _with_stats(df, _stats_row(df, cols, ["mean", "sd"]))
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}",
            F.try_divide(F.col(c) - F.col(f"_mean_{c}"), F.when(F.col(f"_sd_{c}") != 0, F.col(f"_sd_{c}"))),
        )
    return out.drop(*[f"_{k}_{c}" for c in cols for k in ("mean", "sd")])


def min_max(df: DataFrame, cols: Sequence[str], prefix: str = "scaled_") -> DataFrame:
    """Add ``<prefix><c> = (c - min) / (max - min)`` over the whole table."""
    out = _with_stats(df, _stats_row(df, cols, ["min", "max"]))
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", _minmax(F.col(c), F.col(f"_min_{c}"), F.col(f"_max_{c}")))
    return out.drop(*[f"_{k}_{c}" for c in cols for k in ("min", "max")])


def normalize(df: DataFrame, cols: Sequence[str], prefix: str = "normalized_") -> DataFrame:
    """The two-step normalisation, z-score then min-max, row by row.

    Computed literally (z-score, then min-max of the z-scores), with both
    statistics rows taken in one pass each.  Equals ``min_max`` up to rounding.
    """
    z = zscore(df, cols, prefix="_z_")
    zcols = [f"_z_{c}" for c in cols]
    out = _with_stats(z, _stats_row(z, zcols, ["min", "max"]))
    for c in cols:
        zc = f"_z_{c}"
        out = out.withColumn(f"{prefix}{c}", _minmax(F.col(zc), F.col(f"_min_{zc}"), F.col(f"_max_{zc}")))
    return out.drop(*zcols, *[f"_{k}_{zc}" for zc in zcols for k in ("min", "max")])


def scaled_mean(
    df: DataFrame,
    keys: Sequence[str],
    measures: dict[str, str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Mean of whole-table min-max scaled measures per group, in one grouped scan.

    ``measures`` maps an input column to its output name.  A group whose
    values are all NULL keeps its row with a NULL mean.  ``extra_aggs`` are
    further aggregates computed in the same scan.
    """
    aggs = []
    for c in measures:
        aggs += [F.avg(c).alias(f"_avg_{c}"), F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    grouped = df.groupBy(*keys).agg(*aggs, *extra_aggs)
    # The global extremes come from the grouped rows, one per group, through
    # a window over all of them.  This keeps a single scan of the fact rows
    # (a separate global aggregate would scan them again); only the grouped
    # rows, a few thousand at most for the marts, meet in one partition.
    everything = Window.partitionBy()
    out = grouped
    for c, name in measures.items():
        lo = F.min(f"_min_{c}").over(everything)
        hi = F.max(f"_max_{c}").over(everything)
        out = out.withColumn(name, _minmax(F.col(f"_avg_{c}"), lo, hi))
    extra_cols = [c for c in grouped.columns if c not in keys and not c.startswith(("_avg_", "_min_", "_max_"))]
    return out.select(*keys, *measures.values(), *extra_cols)
