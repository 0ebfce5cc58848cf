"""Date text of API records and landed rows: strict ISO parsing and format classes.

Accepted instants are ``YYYY-MM-DD`` (midnight UTC) and
``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and a ``+HHMM``/``-HHMM``
offset or ``Z``.  Parsing runs inside Spark's JVM expressions; nothing here is
a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-text patterns of the date formats (ASCII digits only; \z is the absolute end).
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME_OFFSET_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{4}\z"
ISO_DATETIME_Z_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
SLASH_DATE_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# Spark datetime patterns for the accepted forms; the fraction takes 1 to 9 digits.
DATE_PATTERN = "yyyy-MM-dd"
DATETIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX"
SLASH_PATTERN = "MM/dd/yyyy"


def _text(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def try_parse_instant(col: str | Column) -> Column:
    """The UTC instant named by accepted ISO text, else NULL (also for impossible days)."""
    t = _text(col)
    return (
        F.when(t.rlike(ISO_DATE_RE), F.try_to_timestamp(t, F.lit(DATE_PATTERN)))
        .when(
            t.rlike(ISO_DATETIME_OFFSET_RE) | t.rlike(ISO_DATETIME_Z_RE),
            F.try_to_timestamp(t, F.lit(DATETIME_PATTERN)),
        )
    )


def parse_instant(col: str | Column, dtype: T.DataType | None = None, what: str = "date") -> Column:
    """Strict parse: NULL stays NULL, accepted text becomes its UTC instant, other text fails the job.

    A column that is already a timestamp passes through unchanged, so parsing is idempotent.
    """
    t = _text(col)
    if isinstance(dtype, T.TimestampType):
        return t
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return t.cast("timestamp")
    parsed = try_parse_instant(t)
    return F.when(t.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {what} text: "), t))
    )


def try_calendar_day(col: str | Column) -> Column:
    """The calendar date written in accepted text, before any shift to UTC; NULL otherwise."""
    t = _text(col)
    return F.when(try_parse_instant(t).isNotNull(), F.to_date(F.substring(t, 1, 10), DATE_PATTERN))


def calendar_day(col: str | Column, what: str = "date") -> Column:
    """Strict form of try_calendar_day: other non-NULL text fails the job."""
    t = _text(col)
    day = try_calendar_day(t)
    return F.when(t.isNull() | day.isNotNull(), day).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {what} text: "), t))
    )


def date_format_class(col: str | Column) -> Column:
    """Format class of date text: iso_date, iso_datetime_offset, iso_datetime_z, slash_date, null, other."""
    t = _text(col)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t.rlike(ISO_DATE_RE), F.lit("iso_date"))
        .when(t.rlike(ISO_DATETIME_OFFSET_RE), F.lit("iso_datetime_offset"))
        .when(t.rlike(ISO_DATETIME_Z_RE), F.lit("iso_datetime_z"))
        .when(t.rlike(SLASH_DATE_RE), F.lit("slash_date"))
        .otherwise(F.lit("other"))
    )


def names_real_date(col: str | Column) -> Column:
    """True when the text's digits name a real calendar date and time (slash dates read as MM/DD/YYYY)."""
    t = _text(col)
    slash = F.when(t.rlike(SLASH_DATE_RE), F.try_to_timestamp(t, F.lit(SLASH_PATTERN)))
    return F.coalesce(try_parse_instant(t), slash).isNotNull()
