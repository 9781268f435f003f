"""Running aggregates over the upload stream.

Each aggregate has two halves:

- a per-batch step, run inside the loader's ``foreachBatch``, that reduces the
  batch's typed rows to a partial state and appends it exactly once per
  batch id (sums and counts per group, distinct (group, learner) pairs,
  the latest practice per series, the first position per record);
- a reader that merges all committed partial states into the current result.

Partial states are small next to the rows (one row per group, pair or
record per batch), merging them is an ordinary grouped aggregate, and a
restarted stream resumes from its checkpoint with no partial state lost or
counted twice.  Late rows are simply folded into their group: nothing is
dropped for being late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitrace.functions import features as fx
from lexitrace.operators.aggregates import pooled_ratio
from lexitrace.operators.staging import SERIES_ORDER
from lexitrace.plans import learners
from lexitrace.sources.store import append_batch, read_batches
from lexitrace.sources.tables import PRACTICE_LOG_COLUMNS, PRACTICE_LOG_SCHEMA

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


@dataclass
class RunningAggregate:
    """A per-batch step writing partial states under ``root``, and their merge."""

    root: str

    def step(self, loaded: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def result(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError


class HourlyActivity(RunningAggregate):
    """Practice per learning language in UTC hour windows of event time."""

    COUNTS = "stream_hourly_counts"
    LEARNERS = "stream_hourly_learners"

    def step(self, loaded: DataFrame, batch_id: int) -> None:
        rows = loaded.where(F.col("timestamp").isNotNull()).withColumn(
            "window_start", F.window(fx.created_at("timestamp"), "1 hour").start
        )
        counts = rows.groupBy("window_start", "learning_language").agg(
            F.count(F.lit(1)).alias("practices"),
            F.sum("session_seen").alias("seen"),
            F.sum("session_correct").alias("correct"),
        )
        pairs = rows.where(F.col("user_id").isNotNull()).select("window_start", "learning_language", "user_id").distinct()
        append_batch(counts, self.COUNTS, batch_id, self.root)
        append_batch(pairs, self.LEARNERS, batch_id, self.root)

    def result(self, spark: SparkSession) -> DataFrame:
        keys = ["window_start", "learning_language"]
        counts = read_batches(
            spark, self.COUNTS,
            _schema(("window_start", _TS), ("learning_language", _S), ("practices", _L), ("seen", _L), ("correct", _L)),
            self.root,
        ).groupBy(*keys).agg(
            F.sum("practices").alias("practices"), F.sum("seen").alias("seen"), F.sum("correct").alias("correct")
        )
        learners_ = read_batches(
            spark, self.LEARNERS, _schema(("window_start", _TS), ("learning_language", _S), ("user_id", _S)), self.root
        ).groupBy(*keys).agg(F.count_distinct("user_id").alias("learners"))
        joined = counts.join(learners_, [counts[k].eqNullSafe(learners_[k]) for k in keys], "left")
        return joined.select(
            counts["window_start"],
            counts["learning_language"],
            "practices",
            F.coalesce(F.col("learners"), F.lit(0)).alias("learners"),
            "seen",
            "correct",
        )


class LanguageTotals(RunningAggregate):
    """Running practice totals and pooled accuracy per learning language."""

    COUNTS = "stream_language_counts"
    LEARNERS = "stream_language_learners"

    def step(self, loaded: DataFrame, batch_id: int) -> None:
        counts = loaded.groupBy("learning_language").agg(
            F.count(F.lit(1)).alias("practices"),
            F.sum("session_seen").alias("seen"),
            F.sum("session_correct").alias("correct"),
        )
        pairs = loaded.where(F.col("user_id").isNotNull()).select("learning_language", "user_id").distinct()
        append_batch(counts, self.COUNTS, batch_id, self.root)
        append_batch(pairs, self.LEARNERS, batch_id, self.root)

    def result(self, spark: SparkSession) -> DataFrame:
        counts = read_batches(
            spark, self.COUNTS,
            _schema(("learning_language", _S), ("practices", _L), ("seen", _L), ("correct", _L)), self.root,
        ).groupBy("learning_language").agg(
            F.sum("practices").alias("practices"),
            F.sum("seen").alias("seen"),
            F.sum("correct").alias("correct"),
            pooled_ratio("correct", "seen").alias("accuracy"),
        )
        learners_ = read_batches(
            spark, self.LEARNERS, _schema(("learning_language", _S), ("user_id", _S)), self.root
        ).groupBy("learning_language").agg(F.count_distinct("user_id").alias("learners"))
        joined = counts.join(learners_, counts["learning_language"].eqNullSafe(learners_["learning_language"]), "left")
        return joined.select(
            counts["learning_language"],
            "practices",
            F.coalesce(F.col("learners"), F.lit(0)).alias("learners"),
            "seen",
            "correct",
            "accuracy",
        )


class FirstCopies(RunningAggregate):
    """Resent records dropped: one row per distinct record at its first arrival position.

    Arrival order is file name, then line number, so the first copy is the
    smallest position among all copies, whichever batch brought them.
    """

    TABLE = "stream_first_copies"

    def step(self, loaded: DataFrame, batch_id: int) -> None:
        firsts = loaded.groupBy(*PRACTICE_LOG_COLUMNS).agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
        append_batch(
            firsts.select(*PRACTICE_LOG_COLUMNS, "_first.file_name", "_first.line_no"), self.TABLE, batch_id, self.root
        )

    def result(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(list(PRACTICE_LOG_SCHEMA.fields) + [T.StructField("file_name", _S), T.StructField("line_no", _L)])
        parts = read_batches(spark, self.TABLE, schema, self.root)
        merged = parts.groupBy(*PRACTICE_LOG_COLUMNS).agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
        return merged.select(*PRACTICE_LOG_COLUMNS, "_first.file_name", "_first.line_no")


class SeriesState(RunningAggregate):
    """Each learner's latest practice per word, upserted as rows arrive.

    "Latest" is by practice time (then the staging tie order), never by
    arrival, so a late row replaces the state only if it is later in time.
    """

    TABLE = "stream_series_state"
    _LATEST = T.StructType([f for c in SERIES_ORDER for f in PRACTICE_LOG_SCHEMA.fields if f.name == c])

    def step(self, loaded: DataFrame, batch_id: int) -> None:
        rows = loaded.where(
            F.col("user_id").isNotNull() & F.col("lexeme_id").isNotNull() & F.col("timestamp").isNotNull()
        )
        state = rows.groupBy("user_id", "lexeme_id").agg(
            F.max(F.struct(*[F.col(c) for c in SERIES_ORDER])).alias("latest"),
            F.min("timestamp").alias("first_ts"),
            F.count(F.lit(1)).alias("practices"),
        )
        append_batch(state, self.TABLE, batch_id, self.root)

    def result(self, spark: SparkSession) -> DataFrame:
        schema = _schema(
            ("user_id", _S), ("lexeme_id", _S), ("latest", self._LATEST), ("first_ts", _L), ("practices", _L)
        )
        merged = read_batches(spark, self.TABLE, schema, self.root).groupBy("user_id", "lexeme_id").agg(
            F.max("latest").alias("_last"), F.min("first_ts").alias("_first"), F.sum("practices").alias("practices")
        )
        return merged.select(
            "user_id",
            "lexeme_id",
            F.col("_last.learning_language").alias("learning_language"),
            fx.created_at("_first").alias("first_practice_at"),
            fx.created_at("_last.timestamp").alias("last_practice_at"),
            F.col("_last.p_recall").alias("p_recall"),
            F.col("_last.history_seen").alias("history_seen"),
            F.col("_last.history_correct").alias("history_correct"),
            "practices",
        )


class Sessions(RunningAggregate):
    """Study sessions with a thirty-minute gap, over everything streamed so far.

    Keeps the per-practice fields sessions need; sessions are rebuilt with the
    skew-safe sessionizer, so a late row that bridges two sessions merges them.
    """

    TABLE = "stream_session_points"
    _SCHEMA = _schema(("user_id", _S), ("timestamp", _L), ("lexeme_id", _S), ("session_seen", _L), ("session_correct", _L))

    def step(self, loaded: DataFrame, batch_id: int) -> None:
        points = loaded.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
            *self._SCHEMA.fieldNames()
        )
        append_batch(points, self.TABLE, batch_id, self.root)

    def result(self, spark: SparkSession) -> DataFrame:
        return learners.practice_sessions(read_batches(spark, self.TABLE, self._SCHEMA, self.root))
