"""Session settings the library relies on, and the shared folders it writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Practice times are epoch seconds and every date, hour and weekday is a UTC one.
SESSION_TIME_ZONE = "UTC"

# Practices take 10 to 20 times as much memory as in Parquet files, so tasks that sort or
# group what they read get smaller pieces of a file than Spark's default of 128 MB.
READ_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
READ_BYTES = "16m"

# Rows in a file of a result that is computed once and read several times.
ROWS_PER_FILE = 500_000

# Setting under which a deployment may name the root of the stored tables.
OUTPUT_DIR_CONF = "lexitrace.output.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all timestamp derivations assume it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def read_small_pieces(spark: SparkSession) -> SparkSession:
    """Have tasks read files in pieces of ``READ_BYTES``, unless the session names a size itself."""
    if spark.conf.get(READ_BYTES_CONF, None) is None:
        spark.conf.set(READ_BYTES_CONF, READ_BYTES)
    return spark


def output_root(spark: SparkSession) -> str:
    """Root folder of stored tables: ``lexitrace.output.dir`` or the warehouse.

    On a cluster both point at shared storage, so any executor can read what
    another wrote.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, read from the session.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only when it is
    unset does the library pick a folder under the output root, so lineage is
    still cut on shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = f"{output_root(spark)}/_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_id() -> str:
    """A fresh identifier for one job run; used to name folders it creates."""
    return uuid.uuid4().hex[:16]


def compute_once(df: DataFrame) -> DataFrame:
    """``df`` as stored in the checkpoint folder, for results that several steps read.

    The files are compressed, unlike those of a checkpoint, and hold a bounded number of
    rows, so a task that reads them stays small however many rows a partition had.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/computed/{new_run_id()}"
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
