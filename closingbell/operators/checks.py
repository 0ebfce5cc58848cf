"""Declarative data-quality checks.

Each check is a frozen dataclass, so two identical declarations compare equal
and a suite keeps only one of them.  A check does not run itself: it yields
Column expressions, and ``closingbell.operators.suite.validate`` fuses the
expressions of all row-level checks into one aggregation over the data.

Kinds:

* schema-level (judged from ``df.schema`` alone): ColumnsMatchSet, OfType
* row-level (one predicate per row): NotNull, PairGreater, InSet
* group-level (needs a grouping by key): CompoundUnique
* table-level (needs the row count): RowCountBetween
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.functions.missing import missing
from closingbell.schema import type_name


def _kind(kind: T.DataType) -> str:
    """Types of the same kind can be compared."""
    if isinstance(kind, T.NumericType):
        return "number"
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "time"
    return "string" if isinstance(kind, (T.StringType, T.CharType, T.VarcharType)) else kind.simpleString()


def infer_type(value: object) -> T.DataType:
    """The column type that holds a literal value."""
    kinds = {bool: T.BooleanType, int: T.LongType, float: T.DoubleType, Decimal: T.DoubleType, str: T.StringType, datetime: T.TimestampType, date: T.DateType}
    return kinds[type(value)]() if type(value) in kinds else T.NullType()


@dataclass(frozen=True)
class Check:
    """Base of all checks."""

    check_type: ClassVar[str] = ""
    level: ClassVar[str] = ""

    def columns(self) -> tuple[str, ...]:
        return ()

    def check_columns(self) -> str | None:
        cols = self.columns()
        return ",".join(cols) if cols else None

    def absent(self, schema: T.StructType) -> list[str]:
        """Columns the check needs that the schema lacks (names compared exactly)."""
        names = set(schema.fieldNames())
        return [c for c in self.columns() if c not in names]

    def incomparable(self, schema: T.StructType) -> bool:
        """Whether the check would compare values of types that have no common order."""
        return False


@dataclass(frozen=True)
class ColumnsMatchSet(Check):
    """Column names equal a set, in any order, case-sensitive."""

    column_set: tuple[str, ...]
    check_type: ClassVar[str] = "columns_match_set"
    level: ClassVar[str] = "schema"

    def check_columns(self) -> str | None:
        return None

    def evaluate(self, schema: T.StructType) -> tuple[bool, str]:
        names = schema.fieldNames()
        wanted = set(self.column_set)
        have = set(names)
        absent = sorted(wanted - have)
        extra = sorted(have - wanted)
        observed = ",".join(names)
        if absent or extra:
            observed += f" (missing: {','.join(absent)}; extra: {','.join(extra)})"
        return not absent and not extra, observed


@dataclass(frozen=True)
class OfType(Check):
    """A column has the stated type; no widening (bigint is not double, date is not timestamp)."""

    column: str
    type_: str
    check_type: ClassVar[str] = "of_type"
    level: ClassVar[str] = "schema"

    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def evaluate(self, schema: T.StructType) -> tuple[bool, str | None]:
        if self.column not in schema.fieldNames():
            return False, None
        observed = type_name(schema[self.column].dataType)
        return observed == self.type_, observed


@dataclass(frozen=True)
class NotNull(Check):
    """A column has no missing values (NULL, or NaN for doubles)."""

    column: str
    check_type: ClassVar[str] = "not_null"
    level: ClassVar[str] = "row"

    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def predicates(self, schema: T.StructType) -> tuple[Column, Column]:
        """(ignored, unexpected) row predicates."""
        return F.lit(False), missing(F.col(f"`{self.column}`"), schema[self.column].dataType)


@dataclass(frozen=True)
class PairGreater(Check):
    """column_a > column_b in every row (>= with or_equal); rows missing both are ignored."""

    column_a: str
    column_b: str
    or_equal: bool = False
    check_type: ClassVar[str] = "pair_greater"
    level: ClassVar[str] = "row"

    def columns(self) -> tuple[str, ...]:
        return (self.column_a, self.column_b)

    def incomparable(self, schema: T.StructType) -> bool:
        return _kind(schema[self.column_a].dataType) != _kind(schema[self.column_b].dataType)

    def predicates(self, schema: T.StructType) -> tuple[Column, Column]:
        a, b = F.col(f"`{self.column_a}`"), F.col(f"`{self.column_b}`")
        ma = missing(a, schema[self.column_a].dataType)
        mb = missing(b, schema[self.column_b].dataType)
        bad_order = (a < b) if self.or_equal else (a <= b)
        return ma & mb, ma | mb | bad_order


@dataclass(frozen=True)
class InSet(Check):
    """Values belong to an allow-list, compared exactly; missing values are ignored."""

    column: str
    value_set: tuple
    check_type: ClassVar[str] = "in_set"
    level: ClassVar[str] = "row"

    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def incomparable(self, schema: T.StructType) -> bool:
        own = _kind(schema[self.column].dataType)
        return any(_kind(infer_type(v)) != own for v in self.value_set if v is not None)

    def predicates(self, schema: T.StructType) -> tuple[Column, Column]:
        c = F.col(f"`{self.column}`")
        ignored = missing(c, schema[self.column].dataType)
        return ignored, ~F.coalesce(c.isin(list(self.value_set)), F.lit(False))


@dataclass(frozen=True)
class CompoundUnique(Check):
    """A column combination identifies at most one row.

    Rows whose key parts are all missing are ignored; other rows group by the
    key with NULLs grouping together, and every row of a group of two or more
    is unexpected, not only the surplus.
    """

    columns_: tuple[str, ...]
    check_type: ClassVar[str] = "compound_unique"
    level: ClassVar[str] = "group"

    def columns(self) -> tuple[str, ...]:
        return self.columns_


@dataclass(frozen=True)
class RowCountBetween(Check):
    """The row count lies within inclusive bounds; a NULL bound is open."""

    min_value: int | None = None
    max_value: int | None = None
    check_type: ClassVar[str] = "row_count_between"
    level: ClassVar[str] = "table"

    def check_columns(self) -> str | None:
        return None

    def success(self, n: Column) -> Column:
        ok = F.lit(True)
        if self.min_value is not None:
            ok = ok & (n >= F.lit(self.min_value))
        if self.max_value is not None:
            ok = ok & (n <= F.lit(self.max_value))
        return ok


def check_from_spec(check_type: str, kwargs: dict | str) -> Check:
    """Build a check from its kind and keyword arguments (a dict or its JSON text)."""
    kw = json.loads(kwargs) if isinstance(kwargs, str) else dict(kwargs)
    if check_type == "columns_match_set":
        return ColumnsMatchSet(tuple(kw["column_set"]))
    if check_type == "not_null":
        return NotNull(kw["column"])
    if check_type == "of_type":
        return OfType(kw["column"], kw["type"])
    if check_type == "pair_greater":
        return PairGreater(kw["column_a"], kw["column_b"], bool(kw.get("or_equal", False)))
    if check_type == "compound_unique":
        return CompoundUnique(tuple(kw["columns"]))
    if check_type == "row_count_between":
        return RowCountBetween(kw.get("min_value"), kw.get("max_value"))
    if check_type == "in_set":
        return InSet(kw["column"], tuple(kw["value_set"]))
    raise ValueError(f"unknown check type: {check_type}")
