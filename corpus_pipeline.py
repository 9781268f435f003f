"""From raw documents to training tokens: clean, deduplicate, mix and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrace.llm import mixing, piece_coding, quality_rules, queries, simhash, toxicity
from lexitrace.session import checkpoint_root, new_run_id


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without toxic sentences, by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned out towards the target weights of their sources."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    coded = piece_coding.encode_documents(docs, queries.piece_model_file())
    return coded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each is stored before the next reads it."""
    docs = queries.table(spark, data_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
