"""Parquet datasets: scan with the stored schema, write with UTC microsecond timestamps."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _stored_schema(path: str):
    """The Arrow schema in one file footer: that of the first data file, read on the driver."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    fs, root = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.Directory:
        files = sorted(
            f.path
            for f in fs.get_file_info(pafs.FileSelector(root, recursive=True))
            if f.type == pafs.FileType.File and not f.base_name.startswith(("_", "."))
        )
        root = files[0]
    with fs.open_input_file(root) as fh:
        return pq.read_schema(fh)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a stored dataset with its stored types; nothing is cast.

    Spark cannot read nanosecond timestamps (what pandas writes by default).
    Such files are read under a schema that has these columns as integers, and
    each is turned back into a timestamp, zoned or naive as the footer says,
    truncated to microseconds.
    """
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if "PARQUET_TYPE_ILLEGAL" not in str(err) and "NANOS" not in str(err).upper():
            raise
    import pyarrow as pa
    from pyspark.sql.pandas.types import from_arrow_schema

    stored = _stored_schema(path)
    nanos = {f.name: f.type.tz is not None for f in stored if pa.types.is_timestamp(f.type) and f.type.unit == "ns"}
    log.info("reading nanosecond timestamps of %s as integers: %s", path, sorted(nanos))
    plain = pa.schema([pa.field(f.name, pa.int64() if f.name in nanos else f.type) for f in stored])
    df = spark.read.schema(from_arrow_schema(plain)).parquet(path)
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in nanos:
            ts = F.timestamp_micros(F.expr(f"(`{name}` - pmod(`{name}`, 1000)) div 1000"))
            c = ts if nanos[name] else F.to_timestamp_ntz(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        cols.append(c.alias(name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet folder, replacing what was there; no index, no partition column.

    Timestamps are stored as TIMESTAMP_MICROS, adjusted to UTC, rather than
    Spark's legacy INT96.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    df.write.mode("overwrite").parquet(path)
