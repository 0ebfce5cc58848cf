"""Shared pieces of the streaming jobs: sources, idempotent micro-batch sinks, running to the end."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


#: Files of a micro-batch unless a job sets its own number, so a backlog isn't read as one batch.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) as a file stream with its stored schema.

    New files in the folder are picked up as they arrive; ``max_files_per_trigger``
    (default: ``FILES_PER_BATCH``) bounds the size of each micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def write_epoch(df: DataFrame, out_dir: str, epoch_id: int) -> None:
    """Write one micro-batch as partition ``epoch=<id>`` of ``out_dir``, replacing that partition only.

    A micro-batch replayed after a failure gets the same epoch id and the
    same input, so rewriting its partition never counts rows twice.
    """
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(out_dir)
    )


def epoch_sink(
    outputs: Callable[[DataFrame], dict[str, DataFrame]],
    base_dir: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
):
    """A foreachBatch function that writes every DataFrame ``outputs(batch)`` names under ``base_dir``.

    ``prepare`` (for example a gate) runs once per micro-batch and its result
    is persisted while the outputs derived from it are written.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        base = prepare(batch) if prepare else batch
        base.persist()
        try:
            for name, out in outputs(base).items():
                write_epoch(out, os.path.join(base_dir, name), epoch_id)
        finally:
            base.unpersist()

    return sink


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in micro-batches, checkpointing progress, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_epochs(spark: SparkSession, out_dir: str, schema_ddl: str) -> DataFrame:
    """All committed micro-batch outputs of ``out_dir`` (an empty frame before the first batch)."""
    try:
        return spark.read.schema(f"{schema_ddl}, epoch bigint").parquet(out_dir)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema_ddl}, epoch bigint")


def latest_by_epoch(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The value columns of each key's row from its latest epoch (a change log compacted)."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), "epoch").alias("__v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
