"""Latest bar per (date, symbol) kept while landed raw records arrive as a stream."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators.landing import KEY, LANDING_ORDER, landed_rows, rejected_rows
from closingbell.schema import EOD_COLUMNS, PRICE_FIELDS
from closingbell.session import prepare_session, run_dir
from closingbell.sources.parquet import write_parquet
from closingbell.sources.tables import table_path
from closingbell.streaming.runner import epoch_sink, read_epochs, read_stream, run_until_caught_up

STATE_COLUMNS = (*EOD_COLUMNS, "landed_at", "batch_id")
STATE_DDL = (
    "date timestamp, symbol string, open double, high double, low double, close double, "
    "volume double, adj_close double, landed_at timestamp, batch_id bigint"
)


def latest_by_key(landed: DataFrame) -> DataFrame:
    """For each key the greatest landing by LANDING_ORDER; rows without a whole key are left out.

    The maximum of maxima is the maximum, so batches can be reduced one by one, in any order.
    """
    usable = landed.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    win = F.max(F.struct(*[F.col(c) for c in LANDING_ORDER])).alias("__w")
    return usable.groupBy(*KEY).agg(win).select(
        *KEY,
        *[F.col(f"__w.{c}").alias(c) for c in PRICE_FIELDS],
        F.col("__w.landed_at").alias("landed_at"),
        F.col("__w.batch_id").alias("batch_id"),
    )


def _split_batch(raw: DataFrame) -> dict[str, DataFrame]:
    return {"upserts": latest_by_key(landed_rows(raw)).select(*STATE_COLUMNS), "quarantine": rejected_rows(raw)}


def run_upsert(spark: SparkSession, raw_path: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the streaming upsert of raw records at ``raw_path``; return the stored table.

    Each micro-batch adds its latest row per key to ``upserts/`` and its unusable
    rows with reasons to ``quarantine/``; a batch that is run again replaces its own
    rows, and no state is kept in memory.  Once caught up, the upserts are merged into
    a new folder under ``table/``, one row per key.  Earlier versions stay readable.
    """
    prepare_session(spark)
    writer = read_stream(spark, raw_path, max_files_per_trigger).writeStream.foreachBatch(epoch_sink(_split_batch, work))
    run_until_caught_up(writer, os.path.join(work, "checkpoint"))
    version = os.path.join(work, "table", uuid.uuid4().hex)
    write_parquet(latest_by_key(read_epochs(spark, os.path.join(work, "upserts"), STATE_DDL)).select(*STATE_COLUMNS), version)
    return spark.read.parquet(version)


def streamed_latest_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest landed bar per key of raw_eod, maintained as a stream."""
    return run_upsert(spark, table_path(base_dir, "raw_eod"), run_dir(spark, "eod_stream_upsert"))
