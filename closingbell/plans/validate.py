"""Validation jobs over stored EOD datasets."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators.checks import CompoundUnique, InSet, NotNull, PairGreater, RowCountBetween
from closingbell.operators.suite import (
    RESULT_FIELDS,
    eod_suite,
    failed_checks,
    summarize,
    unexpected_rows,
    validate,
)
from closingbell.session import checkpoint_root, prepare_session
from closingbell.sources.parquet import scan_parquet
from closingbell.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

ROW_RESULT_FIELDS = (
    "check_columns",
    "success",
    "element_count",
    "missing_count",
    "unexpected_count",
    "unexpected_percent",
)


@dataclass
class ValidationRun:
    """Results of a suite run: one row per check, the summary row, and the failed checks."""

    results: DataFrame
    summary: DataFrame
    failed: DataFrame

    def report(self) -> dict:
        """Collect the small summary and failure rows and log them (18 rows at most for the EOD suite)."""
        s = self.summary.first()
        failed = [r.asDict() for r in self.failed.collect()]
        log.info("validation: %s of %s checks passed", s["passed"], s["total"])
        for r in failed:
            log.warning(
                "failed check %s %s on %s: unexpected %s, observed %s",
                r["check_id"], r["check_type"], r["check_columns"], r["unexpected_count"], r["observed_value"],
            )
        return {"passed": s["passed"], "total": s["total"], "success": s["success"], "failed": failed}


def validate_dataset(spark: SparkSession, path: str, checks=None) -> ValidationRun:
    """Scan a stored dataset with its stored schema and run a suite (the EOD suite by default).

    The result rows, one per check, are checkpointed: summary and failures derive from them
    without another scan of the dataset.
    """
    prepare_session(spark)
    checkpoint_root(spark)
    df = scan_parquet(spark, path)
    results = validate(df, checks if checks is not None else eod_suite()).checkpoint()
    return ValidationRun(results, summarize(results), failed_checks(results))


def reported_validation(spark: SparkSession, path: str, checks=None) -> DataFrame:
    """Run a suite on a stored dataset, log the summary and each failed check, and return the result rows."""
    run = validate_dataset(spark, path, checks)
    run.report()
    return run.results


def eod_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 18 EOD checks on the stored eod_bars dataset."""
    return reported_validation(spark, table_path(base_dir, "eod_bars"))


def notebook_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The notebook suite (naive timestamps, integer volume) on the legacy-typed dataset."""
    checks = eod_suite(date_type="timestamp_ntz", volume_type="bigint")
    return reported_validation(spark, table_path(base_dir, "eod_bars_legacy"), checks)


def eod_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """passed, total and overall verdict of the EOD suite on eod_bars."""
    return validate_dataset(spark, table_path(base_dir, "eod_bars")).summary


def eod_failed_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed checks of the EOD suite on eod_bars, result columns unchanged."""
    return validate_dataset(spark, table_path(base_dir, "eod_bars")).failed


def eod_failed_check_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offending eod_bars rows of each failed row-level check, tagged by check_id."""
    prepare_session(spark)
    return unexpected_rows(read_table(spark, base_dir, "eod_bars"), eod_suite())


def daily_batch_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 18 EOD checks per trading day of eod_bars; NULL dates form one batch."""
    prepare_session(spark)
    df = read_table(spark, base_dir, "eod_bars")
    return validate(df, eod_suite(), by={"batch_date": "date"})


def symbol_batch_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 18 EOD checks per symbol of eod_bars; rows without a symbol form one batch.

    A companion to the daily batches: which tickers carry the faults.  The
    checks of all batches run as one grouped aggregation, so a symbol
    holding most of the rows is combined map-side like any other; within a
    batch, compound_unique finds dates repeated for that symbol.
    """
    prepare_session(spark)
    df = read_table(spark, base_dir, "eod_bars")
    return validate(df, eod_suite(), by={"batch_symbol": "symbol"})


def _row_checks(df: DataFrame, checks) -> DataFrame:
    return validate(df, checks).select(*ROW_RESULT_FIELDS)


def raw_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """not_null on the key and price columns of the landed raw records."""
    df = read_table(spark, base_dir, "raw_eod")
    return _row_checks(df, [NotNull(c) for c in ("date", "symbol", "open", "close", "volume")])


def raw_high_above_low(spark: SparkSession, base_dir: str) -> DataFrame:
    """pair_greater high > low on the landed raw records (flat bars fail)."""
    return _row_checks(read_table(spark, base_dir, "raw_eod"), [PairGreater("high", "low")])


def bars_high_at_least_low(spark: SparkSession, base_dir: str) -> DataFrame:
    """The relaxed pair check high >= low on eod_bars (flat bars pass)."""
    return _row_checks(read_table(spark, base_dir, "eod_bars"), [PairGreater("high", "low", or_equal=True)])


def raw_key_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """compound_unique (date, symbol) on the raw date text and symbol of raw_eod."""
    return _row_checks(read_table(spark, base_dir, "raw_eod"), [CompoundUnique(("date", "symbol"))])


def listing_asset_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """in_set asset_type in {Stock, ETF} on symbol_listings, exact comparison."""
    return _row_checks(read_table(spark, base_dir, "symbol_listings"), [InSet("asset_type", ("Stock", "ETF"))])


STORED_TABLES = ("symbol_listings", "api_pages", "raw_eod", "eod_bars", "eod_bars_legacy", "check_suites")


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """row_count_between(min 1) for every stored table: one counting scan per table, unioned."""
    check = RowCountBetween(1, None)
    parts = []
    for name in STORED_TABLES:
        counted = read_table(spark, base_dir, name).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count", check.success(F.col("row_count")).alias("success")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suites_from_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every suite declared in check_suites run against its target table.

    check_suites is a small declaration table (one row per declared check), so
    its rows are collected on the driver to build the plans; the checks
    themselves run as Spark aggregations over each target table.
    """
    from closingbell.operators.checks import check_from_spec

    prepare_session(spark)
    decl = read_table(spark, base_dir, "check_suites").select(
        "suite_name", "target_table", "check_id", "check_type", "kwargs"
    )
    suites: dict[tuple[str, str], list] = {}
    for r in decl.collect():
        suites.setdefault((r["suite_name"], r["target_table"]), []).append(
            (r["check_id"], check_from_spec(r["check_type"], r["kwargs"]))
        )
    parts = []
    for (suite, target), checks in sorted(suites.items()):
        res = validate(read_table(spark, base_dir, target), checks)
        parts.append(res.select(F.lit(suite).alias("suite_name"), F.lit(target).alias("target_table"), *RESULT_FIELDS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("suite_name", "check_id")
