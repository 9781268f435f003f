"""Readers for the source tables: practice log, lookups and language seeds.

Every reader binds columns by name and casts to the declared type, so a file
whose column order differs still loads correctly and a missing column fails
loudly instead of shifting values into the wrong place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRACTICE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("p_recall", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("delta", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("learning_language", T.StringType()),
        T.StructField("ui_language", T.StringType()),
        T.StructField("lexeme_id", T.StringType()),
        T.StructField("lexeme_string", T.StringType()),
        T.StructField("history_seen", T.LongType()),
        T.StructField("history_correct", T.LongType()),
        T.StructField("session_seen", T.LongType()),
        T.StructField("session_correct", T.LongType()),
    ]
)
PRACTICE_LOG_COLUMNS = [f.name for f in PRACTICE_LOG_SCHEMA.fields]

MODIFIERS_SCHEMA = T.StructType(
    [
        T.StructField("modifier_code", T.StringType()),
        T.StructField("modifier_category", T.StringType()),
        T.StructField("modifier_detail", T.StringType()),
    ]
)
PARTS_OF_SPEECH_SCHEMA = T.StructType(
    [
        T.StructField("pos_code", T.StringType()),
        T.StructField("pos_category", T.StringType()),
        T.StructField("pos_detail", T.StringType()),
    ]
)
LANGUAGES_SCHEMA = T.StructType(
    [
        T.StructField("language_code", T.StringType()),
        T.StructField("language_name", T.StringType()),
        T.StructField("is_germanic", T.BooleanType()),
        T.StructField("is_romance", T.BooleanType()),
    ]
)
LANGUAGE_DISTANCES_SCHEMA = T.StructType(
    [
        T.StructField("language_pair_code", T.StringType()),
        T.StructField("source_language", T.StringType()),
        T.StructField("target_language", T.StringType()),
        T.StructField("lexical_distance", T.DoubleType()),
        T.StructField("phonological_distance", T.DoubleType()),
    ]
)

SCHEMAS = {
    "practice_log": PRACTICE_LOG_SCHEMA,
    "lexeme_modifiers": MODIFIERS_SCHEMA,
    "parts_of_speech": PARTS_OF_SPEECH_SCHEMA,
    "languages": LANGUAGES_SCHEMA,
    "language_distances": LANGUAGE_DISTANCES_SCHEMA,
}

# The language seed the project ships: code, name, Germanic flag, Romance flag.
DEFAULT_LANGUAGES = [
    ("en", "English", True, False),
    ("de", "German", True, False),
    ("es", "Spanish", False, True),
    ("fr", "French", False, True),
    ("it", "Italian", False, True),
    ("pt", "Portuguese", False, True),
]

# The distance seed the project ships: pair code, source and target language
# names, lexical distance, phonological distance (stored in one direction).
DEFAULT_LANGUAGE_DISTANCES = [
    ("en-de", "English", "German", 44.47, 37.64),
    ("fr-es", "French", "Spanish", 19.96, 38.58),
    ("fr-it", "French", "Italian", 21.63, 40.94),
    ("fr-pt", "French", "Portuguese", 17.76, 43.27),
    ("es-it", "Spanish", "Italian", 10.40, 11.13),
    ("es-pt", "Spanish", "Portuguese", 1.75, 14.22),
    ("it-pt", "Italian", "Portuguese", 11.53, 41.23),
]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    Raises if a column is missing, rather than binding columns by position.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_file(data_dir: str, name: str) -> str:
    """Path of a source table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one source table from a folder of Parquet tables, typed by name."""
    df = spark.read.parquet(table_file(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_practice_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "practice_log")


ROW_KEY = "_row_key"


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_row_key``, a hash of each row's file and position in it.

    Taken from Parquet scan metadata, so it tells repeated rows apart and is
    the same on every read of the same files, whatever the partitioning.
    Call it on a DataFrame straight from ``spark.read.parquet``.
    """
    return df.withColumn(ROW_KEY, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def read_practice_log_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed practice log with a stable per-row key (``_row_key``) at the end."""
    raw = with_row_key(spark.read.parquet(table_file(data_dir, "practice_log")))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRACTICE_LOG_SCHEMA.fields], ROW_KEY)


def read_log_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Load practice logs stored as CSV files (optionally gzipped) into the typed log.

    Columns are read by header name as text and cast by name, so files may
    order their columns differently; a file whose header disagrees with the
    others fails instead of loading shifted values.  Gzipped files cannot be
    split, so prefer many files over one large one, and convert to Parquet
    once.
    """
    raw = (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .csv(path)
    )
    return conform(raw, PRACTICE_LOG_SCHEMA)


def _seed_or_file(
    spark: SparkSession, path: str | None, schema: T.StructType, rows: list[tuple]
) -> DataFrame:
    if path is None:
        return spark.createDataFrame(rows, schema)
    if path.endswith(".csv"):
        return spark.read.schema(schema).option("header", "true").csv(path)
    return conform(spark.read.parquet(path), schema)


def languages(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The language dimension: code, name and the two family flags.

    Reads ``path`` (CSV with header or Parquet) or, without one, the shipped seed.
    """
    return _seed_or_file(spark, path, LANGUAGES_SCHEMA, DEFAULT_LANGUAGES)


def language_distances(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Lexical and phonological distance per language pair, stored in one direction."""
    return _seed_or_file(spark, path, LANGUAGE_DISTANCES_SCHEMA, DEFAULT_LANGUAGE_DISTANCES)


# The loaded seeds in DuckDB SQL: the rows as given, typed.
LOAD_LANGUAGES_SQL = "SELECT language_code, language_name, is_germanic, is_romance FROM languages"
LOAD_LANGUAGE_DISTANCES_SQL = """
SELECT language_pair_code, source_language, target_language, lexical_distance, phonological_distance
FROM language_distances"""
