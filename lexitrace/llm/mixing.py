"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.llm.sampling import uniform
from lexitrace.operators.joins import small_side

# Without given weights a source weighs its size to this power, so small sources
# are repeated and a dominant one is thinned out.
SMOOTHING = 0.5


def poisson_steps(mean: Column) -> Column:
    """P(N <= k) for k = 0, 1, ... of a Poisson variable N, until what is left is
    below the resolution of ``uniform``.  The number of values at or below a
    uniform number is then a Poisson draw."""
    last = F.ceil(mean + F.sqrt(mean) * 12 + 40).cast("int")
    first = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("steps"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(
            log_p.alias("log_p"), F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + F.exp(log_p))).alias("steps")
        )

    drawn = F.aggregate(F.sequence(F.lit(1), last), first, step, lambda acc: acc["steps"])
    return F.when(mean > 0, drawn).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Mean copies per document of each source, so that sources fill shares of the
    characters in proportion to ``weights`` and the total stays as it is.

    Sources absent from ``weights`` get weight 0.  Returns ``mix_source``, ``rate``.
    """
    sizes = docs.groupBy(F.col("source").alias("mix_source")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(SMOOTHING))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("mix_source") == name, F.lit(float(value))).otherwise(weight)
    weighed = sizes.select("mix_source", "size", weight.alias("weight"))
    totals = weighed.where("size > 0").agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("all_size") * F.col("weight") / F.col("all_weight") / F.col("size")
    return weighed.crossJoin(F.broadcast(totals)).select(
        "mix_source", F.when(F.expr("size > 0 AND all_weight > 0"), rate).otherwise(F.lit(1.0)).alias("rate")
    )


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 17) -> DataFrame:
    """``docs`` resampled to the target weights and shuffled over the whole table.

    Every document is repeated N times, N drawn from a Poisson distribution with
    the rate of its source and a seed made of ``seed``, doc_id and a hash of the
    text, so a re-run and a retried task draw the same.  Repeated input rows draw
    alike.  A null source is a source of its own; a source without any character
    keeps each document at rate 1.  All columns of ``docs`` stay, none is added.
    """
    steps = small_side(repetition_rates(docs, weights).select("mix_source", poisson_steps(F.col("rate")).alias("mix_steps")))
    name = F.struct(*docs.columns)
    joined = docs.select(name.alias("doc")).join(steps, F.col("doc.source").eqNullSafe(F.col("mix_source")))
    draw = uniform(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))
    drawn = joined.select("doc", draw.alias("draw"), "mix_steps")
    copies = drawn.select("doc", F.size(F.filter("mix_steps", lambda p: p <= F.col("draw"))).alias("copies")).where("copies > 0")
    spread = copies.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    placed = spread.withColumn("place", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy", "doc.text"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")
