"""Bars that land again, reported in the micro-batch in which they arrive."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from closingbell.operators.landing import usable_landed_rows
from closingbell.session import prepare_session, run_dir
from closingbell.sources.tables import table_path
from closingbell.streaming.runner import read_stream, run_until_caught_up

REPEAT_DDL = "at bigint, symbol string, copy bigint, batch_id bigint"


def number_copies(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Report every row whose instant has been seen; the state is how often each instant of the group was."""
    seen = np.frombuffer(state.get[0], np.int64).reshape(2, -1) if state.exists else np.zeros((2, 0), np.int64)
    counts = pd.Series(seen[1], seen[0])
    for rows in batches:
        copy = rows.groupby("at").cumcount() + 1 + rows["at"].map(counts).fillna(0).astype(np.int64)
        counts = counts.add(rows["at"].value_counts(), fill_value=0).astype(np.int64)
        again = copy > 1
        yield pd.DataFrame({"at": rows["at"], "symbol": rows["symbol"], "copy": copy, "batch_id": rows["batch_id"]})[again]
    state.update((np.stack((counts.index.to_numpy(np.int64), counts.to_numpy(np.int64))).tobytes(),))


def run_repeat_stream(spark: SparkSession, raw_path: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the report of repeated bars among the raw records at ``raw_path``; return all reports so far.

    Counts are kept by symbol and year in Spark's checkpointed state, so a symbol with most of
    the records is spread, and a state holds the sessions of one year.  State and output are
    committed with each micro-batch: a restart misses no repeat and reports none twice.
    """
    prepare_session(spark)
    usable = usable_landed_rows(read_stream(spark, raw_path, max_files_per_trigger))
    keyed = usable.select("symbol", F.year("date").alias("year"), F.unix_micros("date").alias("at"), "batch_id")
    repeats = keyed.groupBy("symbol", "year").applyInPandasWithState(number_copies, REPEAT_DDL, "seen binary", "append", GroupStateTimeout.NoTimeout)
    found = repeats.select(F.timestamp_micros("at").alias("date"), "symbol", "copy", "batch_id")
    out = os.path.join(work, "repeats")
    run_until_caught_up(found.writeStream.format("parquet").option("path", out), os.path.join(work, "checkpoint"))
    return spark.read.schema(found.schema).parquet(out)


def streamed_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every further landing of a bar in raw_eod, reported as it arrives."""
    return run_repeat_stream(spark, table_path(base_dir, "raw_eod"), run_dir(spark, "eod_stream_repeats"))
