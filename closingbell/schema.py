"""Schemas and constants of the end-of-day bar model."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight normalized EOD columns, in their fixed output order.
EOD_COLUMNS: tuple[str, ...] = (
    "date",
    "symbol",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "adj_close",
)

# Every field stays nullable so that bad rows reach the validator.
EOD_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("adj_close", T.DoubleType(), True),
    ]
)

# Numeric fields of an API record, all read as doubles.
PRICE_FIELDS: tuple[str, ...] = ("open", "high", "low", "close", "volume", "adj_close")

# The default watchlist of seven symbols, as the default suite's allow-list lists them.
WATCHLIST: tuple[str, ...] = ("AAPL", "MSFT", "AMZN", "GOOGL", "META", "NVDA", "TSLA")

# Default request window of the ingest job, both ends inclusive.
DEFAULT_WINDOW: tuple[str, str] = ("2025-01-01", "2025-01-10")

# Default page size and offset of a request.
DEFAULT_LIMIT = 1000
DEFAULT_OFFSET = 0

# Short type names used by type checks and schema reports.
_TYPE_NAMES = {
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp_ntz",
    T.DateType: "date",
    T.StringType: "string",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.LongType: "bigint",
    T.IntegerType: "int",
    T.ShortType: "smallint",
    T.ByteType: "tinyint",
    T.BooleanType: "boolean",
    T.BinaryType: "binary",
}


def type_name(dtype: T.DataType) -> str:
    """Short name of a stored column type: timestamp, timestamp_ntz, date, string, double, bigint."""
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString()


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))
