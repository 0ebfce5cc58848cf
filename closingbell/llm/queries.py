"""Queries over the corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.session import run_dir

from . import bagminhash, likelihood, lines, mixing, neighbours, packing, quality, repeats, suffixes, wavelet


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score of each document, learnt from two thirds of the labelled ones."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text", "n_chars")
    model = quality.fit_quality(documents, _table(spark, base_dir, "labels"))
    score = F.col("quality_score")
    return quality.with_quality(documents, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row a piece."""
    pieces = packing.pack(_table(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    size = mixing.word_count(F.col("text"))
    taken = mixing.copies(_table(spark, base_dir, "documents")).withColumn("size", size)
    return taken.select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), (F.col("size") * F.col("_copies")).alias("taken")
    )


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as wavelet matrices and read back."""
    path = f"{run_dir(spark, 'tokens')}/shards"
    wavelet.write_tokens(_table(spark, base_dir, "documents"), path)
    return wavelet.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return bagminhash.near_duplicates(_table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the 50-word windows that an earlier document has."""
    kept = repeats.without_repeats(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def passages_in_common(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 or more words that documents share."""
    return suffixes.shared_passages(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the lines that resemble an earlier line, and how many those were."""
    return lines.without_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))


def documents_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    return likelihood.judged(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
