"""Recorded API response pages: gating, decoding and the records they deliver.

A page is (request_id, page_offset); each HTTP attempt at it is one row with
its status and raw body.  The ingest counts, per page, the attempt with the
greatest attempt number.  Finding it touches only narrow columns (a grouped
max), and the bodies are then filtered by a semi-join on page_id, which Spark
broadcasts when the page-id set is measured small (AQE) and shuffles
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.envelope import (
    data_array,
    declared_total,
    gate_reason,
    has_data_array,
    json_value_type,
    key_is_text,
    parse_body,
    RECORD_FIELDS,
    typed_records,
)

PAGE = ("request_id", "page_offset")


def explode_elements(df: DataFrame, keep, collection: Column, names: tuple[str, ...]) -> DataFrame:
    """One row per element of an array (or entry of a map), with its 0-based position first.

    NULL and empty collections give no rows, as with ``posexplode``, but the
    rows are produced by ``posexplode_outer`` and the outer row dropped by its
    NULL position.  That filter refers to the generator's output, so it stays
    above it; a plain explode makes Spark infer a non-empty filter on the
    collection and push it below, which evaluates the whole decoding
    expression twice (and, above a spreading repartition, in the scan's tasks).
    """
    out = df.select(*keep, F.posexplode_outer(collection).alias(*names))
    return out.where(F.col(names[0]).isNotNull())


def counted_attempts(pages: DataFrame) -> DataFrame:
    """The attempt that counts for each page: the greatest attempt number, then the greatest page_id."""
    last = F.max(F.struct("attempt", "page_id"))["page_id"]
    ids = pages.groupBy(*PAGE).agg(last.alias("page_id"))
    return pages.join(ids.select("page_id"), on="page_id", how="left_semi")


def spread(pages: DataFrame) -> DataFrame:
    """Spread a narrow scan of pages over the cluster's cores before decoding.

    Decoding is CPU-heavy per byte, and a small table of large bodies may sit
    in one Parquet row group, hence one task.  When the scan would leave more
    than half the cores idle, a round-robin repartition costs one small
    shuffle; a wider scan is left alone, since shuffling the bodies would
    cost more than the idle cores.  Apply it to the scan itself (a table as
    read, or a micro-batch): the partition count of a plain scan is known
    without running anything, whereas asking a plan with a shuffle runs it.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() * 2 <= cores:
        return pages.repartition(cores)
    return pages


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages with the body parsed once into ``__env`` (a VARIANT column)."""
    return pages.withColumn("__env", parse_body(F.col("body")))


def with_gate(pages: DataFrame) -> DataFrame:
    """Pages with the parsed envelope ``__env`` and the gate ``reason`` (NULL when good)."""
    return _parsed(pages).withColumn("reason", gate_reason(F.col("status"), F.col("body"), F.col("__env")))


def gate_failures(pages: DataFrame) -> DataFrame:
    """Every attempt that fails the gate, with the reason; each attempt is judged alone."""
    return (
        with_gate(pages)
        .where(F.col("reason").isNotNull())
        .select("page_id", "request_id", "page_offset", "attempt", "status", "reason")
    )


def page_summaries(pages: DataFrame, typed: bool = True) -> DataFrame:
    """Per attempt: keys, page_limit, gate reason, good flag, record count and announced total.

    Without ``typed`` an attempt is good when it delivered a data array; its records aren't judged.
    """
    if typed:
        g = with_gate(pages)
    else:
        delivered = has_data_array(F.col("status"), F.col("body"), F.col("__env"))
        g = _parsed(pages).withColumn("reason", F.when(~F.coalesce(delivered, F.lit(False)), F.lit("no_data")))
    arr = data_array(F.col("__env"))
    request_info = [c for c in ("symbol", "date_from", "date_to") if c in pages.columns]
    return g.select(
        "page_id", "request_id", "page_offset", "page_limit", "attempt", "status", *request_info, "reason",
        F.col("reason").isNull().alias("good"),
        F.when(F.col("reason").isNull(), F.size(arr).cast("bigint")).alias("n_records"),
        declared_total(F.col("__env")).alias("declared_total"),
    )


def record_counts(pages: DataFrame) -> DataFrame:
    """Records each attempt delivered: size of data for status 200 JSON objects with a data array, else 0."""
    env = F.col("__env")
    ok = has_data_array(F.col("status"), F.col("body"), env)
    n = F.when(ok, F.size(data_array(env))).otherwise(0).cast("bigint")
    return _parsed(pages).select("page_id", "status", n.alias("record_count"))


def records_of(pages: DataFrame, keep: tuple[str, ...] = ("page_id",), good_only: bool = False, text_keys: bool = False) -> DataFrame:
    """One row per element of data, with ``position`` (0-based) and the record typed.

    With ``text_keys`` a symbol or date that is no JSON text, such as a number, is NULL.

    Attempts count when they have status 200 and a JSON object body with a
    data array; ``good_only`` also requires every record to be well typed.

    Attempts that do not count get a NULL array instead of being filtered
    (``explode_elements`` then gives them no rows): a filter on the gate
    would be pushed below the spreading repartition into the scan's tasks.
    """
    if good_only:
        parsed = with_gate(pages)
        ok = F.col("reason").isNull()
    else:
        parsed = _parsed(pages)
        ok = has_data_array(F.col("status"), F.col("body"), F.col("__env"))
    records = typed_records(F.col("body"), F.col("__env"))
    if text_keys:
        def checked(rec, value):
            is_text = key_is_text(value)
            return F.struct(*[(F.when(is_text[f], rec[f]) if f in ("date", "symbol") else rec[f]).alias(f) for f in RECORD_FIELDS])

        records = F.zip_with(records, data_array(F.col("__env")), checked)
    arrays = parsed.select(*keep, F.when(ok, records).alias("__arr"))
    exploded = explode_elements(arrays, keep, F.col("__arr"), ("position", "__rec"))
    return exploded.select(*keep, F.col("position").cast("int").alias("position"), *[F.col(f"__rec.{f}").alias(f) for f in RECORD_FIELDS])


def record_entries(pages: DataFrame) -> DataFrame:
    """``key_name``, ``value`` and its JSON ``kind`` (NULL for null) for each key of each delivered record.

    Keys compare exactly, and elements that are no objects have none.  Each body
    is read twice in the same task: as a VARIANT (JSON types) and by
    ``from_json`` into string maps (the raw number text, to tell integers from
    fractions).
    """
    env = F.col("__env")
    ok = has_data_array(F.col("status"), F.col("body"), env)
    raw = F.from_json(F.col("body"), "struct<data: array<map<string, string>>>")["data"]
    # Where an element is no record, that parse gives up; the elements are then read one by one.
    elements = F.from_json(F.col("body"), "struct<data: array<string>>")["data"]
    raw = F.coalesce(raw, F.transform(elements, lambda e: F.from_json(e, "map<string, string>")))
    arrays = _parsed(pages).select(F.when(ok, data_array(env)).alias("__arr"), F.when(ok, raw).alias("__raw"))
    pairs = F.transform("__arr", lambda r, i: F.struct(r.alias("v"), F.col("__raw")[i].alias("t")))
    recs = explode_elements(arrays, (), pairs, ("__i", "__r"))
    kv = explode_elements(
        recs, (F.col("__r.t").alias("__t"),), F.try_variant_get(F.col("__r.v"), "$", "map<string, variant>"),
        ("__k", "key_name", "value"),
    )
    text = F.col("__t")[F.col("key_name")]
    kind = F.when(~F.is_variant_null(F.col("value")), json_value_type(F.col("value"), text))
    return kv.select("key_name", "value", kind.alias("kind"), text.alias("text"))


def record_key_profile(pages: DataFrame) -> DataFrame:
    """Per key found in records of attempts with a data array: records holding it, JSON nulls, value types.

    The per-key aggregation pre-aggregates in every task, so a key present in
    every record is no hot spot.
    """
    return record_entries(pages).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind").isNull()).alias("null_records"),
        F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("value_types"),
    )


def record_schema(pages: DataFrame) -> DataFrame:
    """``column_name, data_type`` of the table that holds all delivered records.

    bigint if all values of a key are integers of 64 bits, double if all are
    numbers, boolean if all are booleans, else string; null values don't count.
    Every task folds its values into four counts a key and the counts are added
    up, so one deviating value anywhere decides.
    """
    kind = F.col("kind")
    number, whole = kind.isin("integer", "float"), (kind == "integer") & F.col("text").try_cast("bigint").isNotNull()
    counts = record_entries(pages).groupBy("key_name").agg(
        F.count("kind").alias("n"), F.count_if(whole).alias("whole"), F.count_if(number).alias("numbers"), F.count_if(kind == "boolean").alias("booleans")
    )
    all_are = lambda c: (F.col("n") > 0) & (F.col(c) == F.col("n"))
    data_type = F.when(all_are("whole"), "bigint").when(all_are("numbers"), "double").when(all_are("booleans"), "boolean").otherwise("string")
    return counts.select(F.col("key_name").alias("column_name"), data_type.alias("data_type"))


def records_to_table(pages: DataFrame) -> DataFrame:
    """Records of attempts with a data array as a table: the union of their keys as columns, typed by ``record_schema``.

    The schema, one row a key, is collected to build the plan.  Keys compare
    exactly, so names that differ in case are two columns.  Text columns hold
    other values as their JSON text.  An element that is no object has no keys:
    it doesn't shape the columns and becomes a row of NULLs.
    """
    env = F.col("__env")
    ok = has_data_array(F.col("status"), F.col("body"), env)
    recs = explode_elements(_parsed(pages), (), F.when(ok, data_array(env)), ("__i", "__rec")).select("__rec")
    columns = {r["column_name"]: r["data_type"] for r in record_schema(pages).orderBy("column_name").collect()}
    if not columns:
        return recs.select(F.to_json("__rec").alias("record"))
    fields = recs.select(F.try_variant_get("__rec", "$", "map<string, variant>").alias("__t"))
    return fields.select(*[F.try_variant_get(F.try_element_at("__t", F.lit(c)), "$", t).alias(c) for c, t in columns.items()])
