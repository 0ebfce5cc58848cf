"""closingbell: end-of-day market data ingestion and validation on Spark.

The library reads recorded or live API response pages and landed raw records,
normalizes them into a typed end-of-day (EOD) bar table, stores it as Parquet,
and runs declarative data-quality checks on any DataFrame.  Every function
returns a lazy DataFrame unless it is documented as a job that writes.
"""

from closingbell.schema import EOD_COLUMNS, EOD_SCHEMA, WATCHLIST
from closingbell.operators.checks import (
    ColumnsMatchSet,
    CompoundUnique,
    InSet,
    NotNull,
    OfType,
    PairGreater,
    RowCountBetween,
)
from closingbell.operators.suite import (
    eod_suite,
    failed_checks,
    summarize,
    unexpected_rows,
    validate,
)
from closingbell.operators.transforms import normalize_eod

__all__ = [
    "EOD_COLUMNS",
    "EOD_SCHEMA",
    "WATCHLIST",
    "ColumnsMatchSet",
    "CompoundUnique",
    "InSet",
    "NotNull",
    "OfType",
    "PairGreater",
    "RowCountBetween",
    "eod_suite",
    "failed_checks",
    "normalize_eod",
    "summarize",
    "unexpected_rows",
    "validate",
]
