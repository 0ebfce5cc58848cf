"""missing(x): NULL, or NaN for floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.schema import is_float_type


def missing(col: str | Column, dtype: T.DataType) -> Column:
    """True where the value is NULL, or NaN when ``dtype`` is floating point; never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()
