"""Ordered per-series windows that stay balanced when one series is huge.

A plain ``lead``/``lag`` over ``Window.partitionBy(key)`` sends every row of a
key to one task.  One learner account (a shared classroom login, say) can hold
a large share of the log, so series found large in a seeded sample are split
into time buckets (all others are windowed whole, as one bucket):

1. rows are windowed by ``(series, bucket)``, so a hot series is spread over
   as many tasks as it has buckets;
2. each bucket is summarised by its first (or last) row, giving a table with
   one row per non-empty bucket, which is small next to the log;
3. a window over the summaries, partitioned by series alone, finds the
   neighbouring non-empty bucket;
4. rows at a bucket edge take their neighbour from that summary, joined on
   ``(series, bucket)``, which the windowed rows are already partitioned by.

The results equal a single window over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = "_series"
# Leads sorts and joins by series: comparing numbers is much cheaper than comparing ids.
SERIES_HASH = "_series_hash"
BUCKET = "_bucket"
NULL_BUCKET = -(2**63)

# Series with more rows than this are split into time buckets; smaller ones
# are windowed whole.  Hot series are found from a seeded sample, so the
# broadcast list of them is bounded: at most 2 * rows / HOT_SERIES_ROWS keys.
HOT_SERIES_ROWS = 10_000_000
HOT_SAMPLE_FRACTION = 1e-4
HOT_SAMPLE_SEED = 17


def hot_series(base: DataFrame, hot_rows: int, fraction: float, seed: int = HOT_SAMPLE_SEED) -> DataFrame:
    """Series keys whose sampled size suggests more than about ``hot_rows`` rows.

    The threshold on the sample is half the expected count, so series near
    the limit are split too.  Which series are split never changes results,
    only how the work is spread.
    """
    min_sampled = max(1, int(hot_rows * fraction / 2))
    sampled = base.select(SERIES).sample(fraction=fraction, seed=seed) if fraction < 1.0 else base.select(SERIES)
    return (
        sampled.groupBy(SERIES)
        .agg(F.count(F.lit(1)).alias("_sampled"))
        .where(F.col("_sampled") >= min_sampled)
        .select(SERIES, F.lit(True).alias("_hot"))
    )


def _series_key(keys: Sequence[str]) -> Column:
    # A struct key: non-NULL itself, compares NULL fields as equal, and can be
    # used as a plain equi-join key, so NULL user or word ids form a series.
    return F.struct(*[F.col(k) for k in keys])


def neighbour_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    *,
    direction: str = "next",
    prefix: str | None = None,
    hot_rows: int | None = HOT_SERIES_ROWS,
    sample_fraction: float = HOT_SAMPLE_FRACTION,
) -> DataFrame:
    """Add ``<prefix><v>`` holding ``v`` of the next (or previous) row of the series.

    ``keys`` identify a series; ``order`` sorts it (ascending, NULLs first,
    as in SQL); ``bucket`` must be non-decreasing in that order (for example
    the hour of the timestamp that leads ``order``).  Also adds
    ``<prefix>_exists``: whether a neighbour exists at all, so a NULL value is
    told apart from a missing row.  With ``hot_rows=None`` every series is
    bucketed by ``bucket`` as given (the caller has already decided).
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    prefix = prefix if prefix is not None else f"{direction}_"
    forward = direction == "next"
    offset_fn = F.lead if forward else F.lag

    keyed = df.withColumns({SERIES: _series_key(keys), SERIES_HASH: F.xxhash64(*keys)})
    if hot_rows is None:
        flagged, is_hot = keyed, F.lit(True)
    else:
        # Only hot series are bucketed; the rest form one bucket each.  The
        # hot list is bounded by construction, so it is broadcast.
        flagged = keyed.join(F.broadcast(hot_series(keyed, hot_rows, sample_fraction)), SERIES, "left")
        is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    # A NULL bucket (NULL time) sorts first like its rows; the smallest long
    # keeps that order and, unlike NULL, matches itself in the join below.
    base = flagged.withColumn(
        BUCKET, F.when(is_hot, F.coalesce(bucket.cast("long"), F.lit(NULL_BUCKET))).otherwise(F.lit(0).cast("long"))
    )
    sort = [F.col(c).asc_nulls_first() for c in order]
    w_rows = Window.partitionBy(SERIES_HASH, SERIES, BUCKET).orderBy(*sort)
    exists = f"{prefix}_exists"
    inner = base.withColumns(
        {exists: offset_fn(F.lit(True)).over(w_rows), **{f"{prefix}{v}": offset_fn(F.col(v)).over(w_rows) for v in values}}
    )

    # The row a neighbouring bucket contributes: its first row when looking
    # forward, its last when looking back.  Struct ordering matches the sort.
    edge_struct = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    edge = F.min(edge_struct) if forward else F.max(edge_struct)
    summaries = base.where(is_hot).groupBy(SERIES_HASH, SERIES, BUCKET).agg(edge.alias("_edge"))
    w_buckets = Window.partitionBy(SERIES_HASH, SERIES).orderBy(F.col(BUCKET).asc_nulls_first())
    neighbours = summaries.select(
        SERIES_HASH, SERIES, BUCKET, offset_fn(F.col("_edge")).over(w_buckets).alias("_neighbour")
    )

    joined = inner.join(neighbours, on=[SERIES_HASH, SERIES, BUCKET], how="left")
    at_edge = F.col(exists).isNull()
    out = joined.withColumns(
        {
            **{
                f"{prefix}{v}": F.when(at_edge, F.col("_neighbour").getField(f"_v{i}")).otherwise(F.col(f"{prefix}{v}"))
                for i, v in enumerate(values)
            },
            exists: F.when(at_edge, F.col("_neighbour").isNotNull()).otherwise(F.lit(True)),
        }
    )
    return out.drop(SERIES_HASH, SERIES, BUCKET, "_neighbour", *(["_hot"] if hot_rows is not None else []))


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    bucket_seconds: int = 3600,
    out: str = "session_start",
    hot_rows: int = HOT_SERIES_ROWS,
    sample_fraction: float = HOT_SAMPLE_FRACTION,
) -> DataFrame:
    """Add ``out``: the start time of the row's session.

    Rows of one ``key`` ordered by ``ts`` (epoch seconds, non-NULL) belong to
    one session until a gap of more than ``gap_seconds``.  Skew-safe: keys
    found large in a sample are processed bucket by bucket, with session
    starts carried across buckets through a per-bucket summary; other keys
    are one bucket each.
    """
    keyed = df.withColumn(SERIES, _series_key([key]))
    flagged = keyed.join(F.broadcast(hot_series(keyed, hot_rows, sample_fraction)), SERIES, "left").drop(SERIES)
    b = F.when(F.coalesce(F.col("_hot"), F.lit(False)), F.floor(F.col(ts) / F.lit(bucket_seconds))).otherwise(
        F.lit(0).cast("long")
    )
    with_prev = neighbour_values(
        flagged, [key], [ts], [ts], b, direction="previous", prefix="_prev", hot_rows=None
    )
    starts = with_prev.withColumn(
        "_is_start",
        F.col(f"_prev{ts}").isNull() | ((F.col(ts) - F.col(f"_prev{ts}")) > F.lit(gap_seconds)),
    ).withColumn(BUCKET, b)
    start_ts = F.when(F.col("_is_start"), F.col(ts))

    w_rows = (
        Window.partitionBy(key, BUCKET)
        .orderBy(F.col(ts))
        # A range takes in rows of the same second: a session's start among them
        # counts for all, in whatever order a sort leaves them.
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = starts.withColumn("_local_start", F.max(start_ts).over(w_rows))

    # The latest start in any earlier bucket of the key carries over to rows
    # that precede the first start of their own bucket.
    per_bucket = starts.groupBy(key, BUCKET).agg(F.max(start_ts).alias("_bucket_start"))
    w_prior = (
        Window.partitionBy(key)
        .orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = per_bucket.select(key, BUCKET, F.max("_bucket_start").over(w_prior).alias("_carried"))
    result = local.join(carried, on=[key, BUCKET], how="left").withColumn(
        out, F.coalesce(F.col("_local_start"), F.col("_carried"))
    )
    return result.drop(BUCKET, "_hot", "_local_start", "_carried", "_is_start", f"_prev{ts}", "_prev_exists")
