"""Operators against brute-force versions and the laws they must keep."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexitrace.jobs.common import source, traces
from lexitrace.operators.scaling import min_max, normalize, scaled_mean, zscore
from lexitrace.operators.series import neighbour_values, sessionize

MEASURES = [
    "session_learning_rate",
    "history_learning_rate",
    "forgetting_rate",
    "time_effectiveness_since_last_practice",
    "lexeme_familiarity",
]


@pytest.fixture(scope="module")
def series_rows(spark):
    """Made-up practice points: one hot key holds a third of the rows, ties and NULLs included."""
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(40)}"
        word = None if rng.random() < 0.02 else f"w{rng.randrange(3)}"
        ts = None if rng.random() < 0.01 else rng.randrange(0, 10 * 86400, 600)
        rows.append((key, word, ts, rng.randrange(5), float(rng.random())))
    return spark.createDataFrame(rows, "k string, w string, ts long, t long, v double")


@pytest.mark.parametrize("direction", ["next", "previous"])
@pytest.mark.parametrize("hot_rows,fraction", [(10_000_000, 1e-4), (100, 1.0), (40, 0.5)])
def test_bucketed_neighbour_equals_plain_window(series_rows, direction, hot_rows, fraction):
    order = ["ts", "t", "v"]
    got = neighbour_values(
        series_rows, ["k", "w"], order, ["v"], F.floor(F.col("ts") / 3600), direction=direction, prefix="n_",
        hot_rows=hot_rows, sample_fraction=fraction,
    )
    w = Window.partitionBy("k", "w").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    fn = F.lead if direction == "next" else F.lag
    plain = series_rows.withColumn("n_v", fn("v").over(w)).withColumn("n__exists", fn(F.lit(True)).over(w).isNotNull())
    cols = ["k", "w", "ts", "t", "v", "n_v", "n__exists"]
    assert got.select(cols).exceptAll(plain.select(cols)).count() == 0
    assert plain.select(cols).exceptAll(got.select(cols)).count() == 0


@pytest.mark.parametrize("hot_rows,fraction", [(10_000_000, 1e-4), (100, 1.0)])
def test_sessionize_equals_brute_force(series_rows, hot_rows, fraction):
    rows = series_rows.where(F.col("ts").isNotNull()).select("k", "ts")
    tagged = sessionize(rows, "k", "ts", 1800, bucket_seconds=3600, hot_rows=hot_rows, sample_fraction=fraction)
    got = sorted((r.k, r.ts, r.session_start) for r in tagged.collect())
    by_key: dict[str, list[int]] = {}
    for r in rows.collect():
        by_key.setdefault(r.k, []).append(r.ts)
    expected = []
    for k, times in by_key.items():
        start, prev = None, None
        for t in sorted(times):
            if prev is None or t - prev > 1800:
                start = t
            expected.append((k, t, start))
            prev = t
    assert got == sorted(expected)


@pytest.fixture(scope="module")
def small_traces(spark, small_dir):
    return traces(spark, small_dir).cache()


def test_scalers_keep_rows_and_ranges(small_traces):
    n = small_traces.count()
    scaled = min_max(small_traces, MEASURES).cache()
    assert scaled.count() == n
    for m in MEASURES:
        lo, hi = scaled.agg(F.min(f"scaled_{m}"), F.max(f"scaled_{m}")).first()
        assert lo == pytest.approx(0.0) and hi == pytest.approx(1.0)
    z = zscore(small_traces, MEASURES)
    for m in MEASURES:
        mean, sd = z.agg(F.avg(f"standardized_{m}"), F.stddev_samp(f"standardized_{m}")).first()
        assert mean == pytest.approx(0.0, abs=1e-9) and sd == pytest.approx(1.0)


def test_normalize_equals_min_max(small_traces):
    both = normalize(min_max(small_traces, MEASURES), MEASURES)
    for m in MEASURES:
        worst = both.agg(F.max(F.abs(F.col(f"normalized_{m}") - F.col(f"scaled_{m}")))).first()[0]
        assert worst is None or worst < 1e-9


def test_constant_and_empty_measures_give_null(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 2.0), ("b", None)], "g string, x double")
    out = {r.g: r.m for r in scaled_mean(df, ["g"], {"x": "m"}).collect()}
    assert out == {"a": None, "b": None}
    assert min_max(df.limit(0), ["x"]).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trace_plan_broadcasts_dimensions_and_has_no_python(spark, small_dir):
    spark.catalog.clearCache()
    plan = _plan(traces(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "Python" not in plan and "ArrowEval" not in plan
