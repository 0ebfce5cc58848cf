"""The API response envelope: ``{"pagination": {...}, "data": [record, ...]}``.

Bodies are parsed once per scan into Spark's VARIANT type with
``try_parse_json`` (JVM-native, NULL on malformed text), and records are
checked and typed with ``variant_get`` expressions, so decoding stays inside
whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbell.functions.dates import try_parse_instant
from closingbell.schema import PRICE_FIELDS

# A JSON object body starts with "{" after optional JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"
# Bodies up to this size always fit in a VARIANT.
MOST_BYTES = 1 << 26
# Variant type names of JSON numbers.
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_body(body: Column) -> Column:
    """The body as a VARIANT; NULL when it is empty or not valid JSON.

    A body too large for a VARIANT stops the job: taken for bad JSON, its records would be lost.
    """
    parsed = F.try_parse_json(body)
    too_large = parsed.isNull() & (F.octet_length(body) > MOST_BYTES)
    return F.when(too_large, F.raise_error(F.lit(f"a response body of over {MOST_BYTES} bytes can't be parsed"))).otherwise(parsed)


def is_json_object(body: Column, env: Column) -> Column:
    return env.isNotNull() & F.coalesce(body.rlike(_OBJECT_START), F.lit(False))


def data_array(env: Column) -> Column:
    """The ``data`` array of records, NULL when absent or not an array."""
    return F.try_variant_get(env, "$.data", "array<variant>")


def declared_total(env: Column) -> Column:
    """``pagination.total`` as announced by the API, NULL when absent."""
    return F.try_variant_get(env, "$.pagination.total", "bigint")


_CHECKED = "struct<" + ", ".join(f"{f}: variant" for f in (*PRICE_FIELDS, "date")) + ">"


def checked_fields(rec: Column) -> Column:
    """The record's checked fields as a struct of VARIANT values (one cast per record)."""
    return F.try_variant_get(rec, "$", _CHECKED)


def fields_are_well_typed(fields: Column) -> Column:
    """Numbers or NULL in the price and volume fields, accepted ISO text or NULL in date.

    ``fields`` is the struct made by ``checked_fields``; each field's JSON
    type is read from its small VARIANT value.
    """
    ok = F.lit(True)
    for f in PRICE_FIELDS:
        t = F.schema_of_variant(fields[f])
        ok = ok & F.coalesce((t == "VOID") | t.rlike(_NUMERIC_TYPES), F.lit(True))
    d = fields["date"]
    dt = F.schema_of_variant(d)
    text_ok = (dt == "STRING") & try_parse_instant(F.try_variant_get(d, "$", "string")).isNotNull()
    return ok & F.coalesce((dt == "VOID") | text_ok, F.lit(True))


def gate_reason(status: Column, body: Column, env: Column) -> Column:
    """Why an attempt fails the gate, the first that applies; NULL for a good attempt.

    'status' (not 200), 'not_json' (empty, malformed or not an object),
    'no_data' (no data array), 'bad_record' (not an object, a mistyped field or date text).
    """
    arr = data_array(env)
    return (
        F.when(status != 200, F.lit("status"))
        .when(~is_json_object(body, env), F.lit("not_json"))
        .when(arr.isNull(), F.lit("no_data"))
        .when(F.exists(F.transform(arr, checked_fields), lambda f: f.isNull() | ~fields_are_well_typed(f)), F.lit("bad_record"))
    )


def has_data_array(status: Column, body: Column, env: Column) -> Column:
    """Status 200 and a JSON object body with a data array (records not judged)."""
    return (status == 200) & is_json_object(body, env) & data_array(env).isNotNull()


# The declared record schema: date and symbol as written, prices and volume as doubles.
RECORD_DDL = (
    "struct<date: string, symbol: string, open: double, high: double, low: double, "
    "close: double, volume: double, adj_close: double>"
)
RECORD_FIELDS = ("date", "symbol", "open", "high", "low", "close", "volume", "adj_close")


def typed_records(body: Column, env: Column) -> Column:
    """The data array as typed record structs under RECORD_DDL.

    ``from_json`` parses the body straight into the declared types (absent
    keys and JSON null become NULL, extra keys are skipped, integers widen,
    a field holding anything but a number becomes NULL).  Only when the array
    holds something other than objects does it give up, and the records are
    then read from the VARIANT instead.
    """
    declared = F.from_json(body, f"struct<data: array<{RECORD_DDL}>>")["data"]
    fallback = F.transform(data_array(env), lambda r: F.struct(*record_fields(r)))
    return F.coalesce(declared, fallback)


def record_fields(rec: Column) -> list[Column]:
    """date and symbol as written (text), prices and volume as doubles; absent or null fields NULL."""
    return [
        F.try_variant_get(rec, "$.date", "string").alias("date"),
        F.try_variant_get(rec, "$.symbol", "string").alias("symbol"),
        *[F.try_variant_get(rec, f"$.{f}", "double").alias(f) for f in PRICE_FIELDS],
    ]


def json_value_type(value: Column, raw_text: Column) -> Column:
    """JSON type of a non-null value: integer, float, string, boolean, object or array.

    The variant tells numbers from text; the raw token text tells an integer
    from a number written with a fraction or exponent.
    """
    t = F.schema_of_variant(value)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.rlike(_NUMERIC_TYPES), F.when(raw_text.rlike(r"^-?[0-9]+$"), F.lit("integer")).otherwise(F.lit("float")))
    )


def key_is_text(rec: Column) -> Column:
    """For the symbol and the date of a record, whether they are written as JSON text."""
    keys = F.try_variant_get(rec, "$", "struct<date: variant, symbol: variant>")
    return F.struct(*[(F.schema_of_variant(keys[f]) == "STRING").alias(f) for f in ("date", "symbol")])
