"""Publishing stored bars: only a version that passes its checks becomes the current one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators.landing import merge_landed
from closingbell.operators.suite import eod_suite, failed_checks, summarize, validate, with_failed_checks
from closingbell.plans.validate import ValidationRun
from closingbell.session import checkpoint_root, prepare_session, run_dir
from closingbell.sources.tables import read_table, table_path
from closingbell.sources.versions import TableStore, Version

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """The rows left after quarantine fail a check; the published version is unchanged."""


def _run(df: DataFrame, checks) -> ValidationRun:
    results = validate(df, checks).checkpoint()
    return ValidationRun(results, summarize(results), failed_checks(results))


def publish_validated(bars: DataFrame, store: TableStore, checks=None) -> Version:
    """Publish the rows of ``bars`` that no check finds fault with, and quarantine the others.

    All checks judge the whole table first, and their outcome is logged.  Each row is then
    written once, to ``bars`` or with its ``check_ids`` to ``quarantine``, and the rows meant for
    publishing are validated again as they were stored.  Only if every check succeeds do both
    tables become current, together; else ``PublishError`` names the checks that failed.
    """
    checkpoint_root(bars.sparkSession)
    checks = list(checks if checks is not None else eod_suite())
    base = store.current()
    _run(bars, checks).report()
    judged = with_failed_checks(bars, checks).withColumn("faulty", F.size("check_ids") > 0)
    folder = store.write("bars", judged, partition_by="faulty")
    stored = bars.sparkSession.read.schema(judged.schema).parquet(f"{store.root}/{folder}")
    fit = _run(stored.where("not faulty").select(*[F.col(f"`{c}`") for c in bars.columns]), checks).report()
    if not fit["success"]:
        said = ", ".join(f"{r['check_id']} {r['check_type']}" for r in fit["failed"])
        raise PublishError(f"not published: the remaining rows fail {said}")
    return store.publish(base, {"bars": [f"{folder}/faulty=false"], "quarantine": [f"{folder}/faulty=true"] if stored.where("faulty").take(1) else []})


def published_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """eod_bars put through quarantine and published; the rows that a reader then gets."""
    prepare_session(spark)
    bars = read_table(spark, base_dir, "eod_bars")
    store = TableStore(spark, run_dir(spark, "published"))
    publish_validated(bars, store)
    return store.read("bars", bars.schema)


def merge_into_store(store: TableStore, raw: DataFrame) -> Version:
    """Upsert landed raw records into the store's current bars and publish the result in their place."""
    base = store.current()
    merged = merge_landed(store.read("bars", version=base), raw)
    return store.publish(base, {"bars": [store.write("bars", merged)]})


def merged_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """A store whose current bars are eod_bars, with raw_eod merged in as its next version; what a reader then gets."""
    prepare_session(spark)
    store = TableStore(spark, run_dir(spark, "merged"))
    store.publish(store.current(), {"bars": [table_path(base_dir, "eod_bars")]})
    merge_into_store(store, read_table(spark, base_dir, "raw_eod"))
    return store.read("bars")
