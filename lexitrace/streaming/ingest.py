"""Streaming loader of uploaded practice files.

Uploads land as Parquet files of text lines (``batch_id, file_name, line_no,
line``), each landed file holding whole uploads.  A file-source stream picks
them up; every micro-batch is parsed with the batch loader's rules inside
``foreachBatch`` (a line is bound by its own file's header, which arrives in
the same batch) and its outputs are appended to stored tables exactly once
per batch id.  The query's checkpoint records which files were read, so a
restart resumes after the last completed batch, and a batch that is re-run
finds its committed outputs and skips them.

The same batch also feeds the running aggregates of ``streaming.aggregates``,
whose partial states are committed with the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lexitrace.sources import uploads
from lexitrace.sources.store import append_batch, read_batches
from lexitrace.sources.tables import PRACTICE_LOG_SCHEMA

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LOADED_SCHEMA = T.StructType(
    list(PRACTICE_LOG_SCHEMA.fields)
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)

LOG_TABLE = "stream_practice_log"
QUARANTINE_TABLE = "stream_upload_quarantine"

# A per-batch step: receives the typed rows of a batch and its id.
BatchStep = Callable[[DataFrame, int], None]


def upload_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of uploaded lines from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


class UploadBatchWriter:
    """``foreachBatch`` handler: parse the batch, append loaded rows and quarantine, run steps."""

    def __init__(self, root: str, steps: Sequence[BatchStep] = ()):
        self.root = root
        self.steps = list(steps)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A landed file is read by few tasks, often one; parsing is the costly part.
        parsed = uploads.parse_lines(batch.repartition("file_name", "line_no")).persist()
        try:
            loaded = uploads.typed_rows(parsed)
            for step in self.steps:
                step(loaded, batch_id)
            append_batch(uploads.quarantined(parsed), QUARANTINE_TABLE, batch_id, self.root)
            append_batch(loaded, LOG_TABLE, batch_id, self.root)
        finally:
            parsed.unpersist()


def start_ingest(
    stream: DataFrame,
    root: str,
    checkpoint_dir: str,
    steps: Sequence[BatchStep] = (),
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the loader; with ``available_now`` it processes what has landed, then stops."""
    writer = stream.writeStream.foreachBatch(UploadBatchWriter(root, steps)).option(
        "checkpointLocation", checkpoint_dir
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Every row the loader has committed: the twelve log columns plus source position."""
    return read_batches(spark, LOG_TABLE, LOADED_SCHEMA, root)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, QUARANTINE_TABLE, uploads.QUARANTINE_SCHEMA, root)
