"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns what it keeps; ``run`` writes each
result as Parquet and gives the next stage what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.bagminhash import near_duplicates
from closingbell.llm.lines import without_repeated_lines
from closingbell.llm.mixing import mix
from closingbell.llm.packing import pack
from closingbell.llm.quality import fit_quality, with_quality
from closingbell.llm.storage import join_few, saved


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts (score of 0.5 or more)."""
    model = fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return with_quality(docs, model).where("quality_score >= 0.5").drop("quality_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that resemble an earlier line; one that loses all its words goes."""
    kept = without_repeated_lines(docs).where("lines_removed = 0 or trim(text) != ''").drop("lines_removed")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each class of near copies."""
    copies = near_duplicates(docs).where("doc_id != class_id").select("doc_id", F.lit(True).alias("_copy")).distinct()
    return join_few(docs, saved(copies, "copies"), "doc_id").where("_copy is null").drop("_copy")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated so that each source has its share of all words."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
