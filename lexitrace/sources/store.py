"""Stored tables that are replaced atomically.

A stored table is a folder holding immutable data versions and a commit log::

    <root>/<name>/data-<seq>-<run>/        Parquet written by one Spark job
    <root>/<name>/_commits/<seq>-<run>/    one JSON record naming that version

Readers take the version named by the highest committed record.  A writer
first writes a new data folder, then its commit record; both are ordinary
Spark writes whose files appear only at job commit.  A job that dies before
its commit record lands therefore leaves nothing visible: readers keep seeing
the previous version in full, never a half-written one.  Nothing is deleted,
so an interrupted run can be resumed and a reader never loses its files.

Each record also keeps the row count, a fingerprint of the inputs and the
versions of upstream tables used, which lets a refresh tell whether a stored
table is current without reading it.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitrace.session import new_run_id, output_root

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("data_dir", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("upstream", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    """One committed version of a stored table."""

    table_name: str
    seq: int
    run_id: str
    data_dir: str
    row_count: int
    fingerprint: str | None
    upstream: dict
    committed_at: str


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}"


def _expect_missing(error: AnalysisException) -> None:
    """Raise ``error`` again unless it says that a folder does not exist yet."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def latest_commit(spark: SparkSession, name: str, root: str | None = None) -> Commit | None:
    """The newest committed version of ``name``, or None if it was never committed."""
    path = f"{table_path(spark, name, root)}/_commits"
    try:
        log = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(path)
        rows = log.orderBy(F.col("seq").desc(), F.col("run_id").desc()).limit(1).collect()
    except AnalysisException as error:
        _expect_missing(error)
        return None
    if not rows:
        return None
    r = rows[0]
    return Commit(
        table_name=r.table_name,
        seq=r.seq,
        run_id=r.run_id,
        data_dir=r.data_dir,
        row_count=r.row_count,
        fingerprint=r.fingerprint,
        upstream=json.loads(r.upstream or "{}"),
        committed_at=r.committed_at,
    )


def read_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Read the current version of a stored table."""
    commit = latest_commit(spark, name, root)
    if commit is None:
        raise FileNotFoundError(f"stored table {name!r} has no committed version")
    return spark.read.parquet(commit.data_dir)


def _write_counted(df: DataFrame, data_dir: str) -> int:
    """Write ``df`` as Parquet to a new folder; the row count is observed by the write itself."""
    observed = Observation("written")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(data_dir)
    return int(observed.get["rows"])


def write_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    *,
    fingerprint: str | None = None,
    upstream: dict | None = None,
    run_id: str | None = None,
) -> Commit:
    """Store ``df`` as the new version of ``name``, replacing the old one in full.

    The data lands in a new folder; the switch happens when the commit record
    is written, so readers see either the old or the new table, never a mix.
    """
    spark = df.sparkSession
    base = table_path(spark, name, root)
    previous = latest_commit(spark, name, root)
    seq = (previous.seq + 1) if previous else 1
    run = run_id or new_run_id()
    data_dir = f"{base}/data-{seq:06d}-{run}"
    row_count = _write_counted(df, data_dir)
    return _publish(spark, base, Commit(name, seq, run, data_dir, row_count, fingerprint, dict(upstream or {}), _now()))


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def _publish(spark: SparkSession, base: str, commit: Commit) -> Commit:
    """Write the record that makes a version the current one."""
    values = [getattr(commit, field) for field in COMMIT_SCHEMA.names]
    values[COMMIT_SCHEMA.names.index("upstream")] = json.dumps(commit.upstream, sort_keys=True)
    record = spark.createDataFrame([tuple(values)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{base}/_commits/{commit.seq:06d}-{commit.run_id}")
    return commit


@dataclass(frozen=True)
class Release:
    """Several tables in one folder that become visible together, or not at all.

    Tables are written one by one and may be read back to build others.  Readers see
    none of them before ``publish``, and afterwards all of them in place of the last
    release.  A run that stops before leaves the last release as it was.
    """

    spark: SparkSession
    name: str
    base: str
    seq: int
    run_id: str
    data_dir: str

    @staticmethod
    def begin(spark: SparkSession, name: str, root: str | None = None) -> Release:
        base, previous, run = table_path(spark, name, root), latest_commit(spark, name, root), new_run_id()
        seq = previous.seq + 1 if previous else 1
        return Release(spark, name, base, seq, run, f"{base}/data-{seq:06d}-{run}")

    @staticmethod
    def current(spark: SparkSession, name: str, root: str | None = None) -> Release | None:
        """The last published release."""
        last = latest_commit(spark, name, root)
        return last and Release(spark, name, table_path(spark, name, root), last.seq, last.run_id, last.data_dir)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table of this release and return it as stored."""
        df.write.mode("errorifexists").parquet(f"{self.data_dir}/{table}")
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{table}")

    def publish(self) -> Release:
        _publish(self.spark, self.base, Commit(self.name, self.seq, self.run_id, self.data_dir, 0, None, {}, _now()))
        return self


def write_and_read(df: DataFrame, name: str, root: str | None = None, **kwargs) -> DataFrame:
    """Store ``df`` and return the stored version, so callers read what was written."""
    commit = write_table(df, name, root, **kwargs)
    return df.sparkSession.read.parquet(commit.data_dir)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staged result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict | None = None) -> str:
    """A digest of input files (path, size, modification time) and parameters.

    Computed as a Spark aggregate over the file listing, so only one row
    reaches the driver however many files the inputs hold.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", "modificationTime")
    )
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest"),
    ).collect()[0]
    return json.dumps(
        {"files": row.files, "digest": row.digest, "params": params or {}}, sort_keys=True
    )


# Append-only tables written one micro-batch at a time.  Each batch id is
# committed at most once, so a batch that is re-run after a failure or a
# restart is skipped if its output was already committed, and an attempt that
# died before committing leaves only an invisible folder behind.


def batch_commits(spark: SparkSession, name: str, root: str | None = None) -> list[Commit]:
    """The committed batches of an append-only table, one per batch id."""
    path = f"{table_path(spark, name, root)}/_commits"
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(path).collect()
    except AnalysisException as error:
        _expect_missing(error)
        return []
    first: dict[int, Commit] = {}
    for r in sorted(rows, key=lambda r: (r.seq, r.committed_at or "")):
        if r.seq not in first:
            first[r.seq] = Commit(
                r.table_name, r.seq, r.run_id, r.data_dir, r.row_count, r.fingerprint,
                json.loads(r.upstream or "{}"), r.committed_at,
            )
    return [first[k] for k in sorted(first)]


def batch_committed(spark: SparkSession, name: str, batch_id: int, root: str | None = None) -> bool:
    path = f"{table_path(spark, name, root)}/_commits"
    try:
        found = (
            spark.read.schema(COMMIT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .json(path)
            .where(F.col("seq") == batch_id)
            .limit(1)
            .count()
        )
    except AnalysisException as error:
        _expect_missing(error)
        return False
    return found > 0


def append_batch(df: DataFrame, name: str, batch_id: int, root: str | None = None) -> Commit | None:
    """Append one batch's rows to ``name`` exactly once; None if the batch was already committed."""
    spark = df.sparkSession
    if batch_committed(spark, name, batch_id, root):
        return None
    base = table_path(spark, name, root)
    run = new_run_id()
    data_dir = f"{base}/batch-{batch_id:09d}-{run}"
    row_count = _write_counted(df, data_dir)
    commit = Commit(name, batch_id, run, data_dir, row_count, None, {}, dt.datetime.now(dt.timezone.utc).isoformat())
    record = spark.createDataFrame(
        [(name, batch_id, run, data_dir, row_count, None, "{}", commit.committed_at)], COMMIT_SCHEMA
    )
    record.coalesce(1).write.mode("errorifexists").json(f"{base}/_commits/{batch_id:09d}-{run}")
    return commit


def read_batches(spark: SparkSession, name: str, schema: T.StructType, root: str | None = None) -> DataFrame:
    """All committed batches of an append-only table (empty with ``schema`` if none)."""
    dirs = [c.data_dir for c in batch_commits(spark, name, root)]
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)
