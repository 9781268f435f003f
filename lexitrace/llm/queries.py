"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrace.llm import (
    fingerprints,
    manifest,
    mixing,
    piece_coding,
    quality_rules,
    rule_ensemble,
    simhash,
    site_style,
    token_alignment,
    toxicity,
    vector_neighbours,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprints of three-word shingles."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents resampled so that no source dominates, in random order."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    return quality_rules.judge_documents(table(spark, data_dir, "documents"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns labels from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A model fitted to the labelled part of ``docs``, without the held-out fold."""
    labels = table(spark, data_dir, "labels").where(~held_out(4, 2)).select("doc_id", "toxic")
    return toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted", "sentences")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, by weighted rules."""
    labels = table(spark, data_dir, "labels").where(~held_out(5, 0))
    scored = rule_ensemble.score_documents(table(spark, data_dir, "documents"), labels, "quality")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back: which are stored, which revisit another."""
    folder = warc.archive_folder(spark)
    warc.archive_pages(table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, payload=False).where(F.col("record_type").isin("response", "revisit"))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without what its site repeats around it."""
    texts = site_style.extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are nearly the same."""
    return vector_neighbours.near_duplicate_vectors(table(spark, data_dir, "embeddings"), min_cosine=0.95)


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model_file() -> str:
    """The SentencePiece model."""
    return tokenizer_file("piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and the length of the text they decode to."""
    coded = piece_coding.encode_documents(table(spark, data_dir, "documents"), piece_model_file())
    text = piece_coding.decoded(F.col("tokens"), piece_model_file())
    return coded.select("doc_id", F.size("tokens").alias("n_tokens"), F.length(text).alias("decoded_chars"), "tokens")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, tried on a copy in which every seventh or so has a wrong length."""
    docs = table(spark, data_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed_chars = F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    digest = manifest.row_digest(["doc_id", "source", "lang", "n_chars", "text"])
    claimed = manifest.row_digest(["doc_id", "source", "lang", claimed_chars, "text"])
    proven = manifest.manifest(docs, "lang", "doc_id", digest, claimed)
    folded = proven.withColumn("folded_root", manifest.fold(F.col("claimed"), F.col("steps")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("steps")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, tried on an edit of its text and on the next document."""
    spliced = fingerprints.splice_with_next(table(spark, data_dir, "documents"))
    return spliced.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("spliced").cast("binary"), 256).alias("edited_sha256"),
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("spliced_fingerprint")).alias("edited_fingerprint"),
        fingerprints.likeness("fingerprint", "spliced_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    docs = table(spark, data_dir, "documents")
    aligned = token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), piece_model_file())
    described = token_alignment.stored(
        aligned.withColumns(
            {"n_links": F.col("n_groups"), "groups_sha256": F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")}
        ).drop("groups")
    )
    weighed = described.join(token_alignment.link_counts(described), "row", "left").fillna(0, ["n_best", "count_sum"])
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
