"""The EOD suite computed incrementally while stored rows arrive as a stream.

Every micro-batch contributes additive partial counts: per row-level check
its element, ignored and unexpected rows, and per compound-unique check the
row count of each key seen in the batch.  The key counts are the state that
crosses micro-batches: a key whose copies arrive in different batches sums
to 2 or more at the end.  Partials are written per epoch, so a replayed
batch replaces rather than repeats its contribution.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.missing import missing
from closingbell.operators.suite import RESULT_FIELDS, _result_struct, eod_suite, incomparable_result, number_checks
from closingbell.session import prepare_session, run_dir
from closingbell.sources.tables import table_path
from closingbell.streaming.runner import epoch_sink, read_epochs, read_stream, run_until_caught_up

PARTIAL_DDL = "check_id int, element bigint, ignored bigint, unexpected bigint"


def _judges_rows(chk, schema) -> bool:
    """Whether a check can look at rows: its columns are there and of types that can be compared."""
    return not chk.absent(schema) and (chk.level in ("schema", "table") or not chk.incomparable(schema))


def _partials(numbered, schema):
    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        aggs = [F.count(F.lit(1)).alias("__n")]
        rows = [F.struct(F.lit(0).alias("check_id"), F.col("__n").alias("element"), F.lit(0).cast("bigint").alias("ignored"), F.lit(0).cast("bigint").alias("unexpected"))]
        out = {}
        for cid, chk in numbered:
            if not _judges_rows(chk, schema):
                continue
            if chk.level == "row":
                ign, unexp = chk.predicates(schema)
                aggs += [F.count_if(ign).alias(f"__m{cid}"), F.count_if(~ign & F.coalesce(unexp, F.lit(False))).alias(f"__u{cid}")]
                rows.append(F.struct(F.lit(cid).alias("check_id"), F.col("__n").alias("element"), F.col(f"__m{cid}").alias("ignored"), F.col(f"__u{cid}").alias("unexpected")))
            elif chk.level == "group":
                keys = list(chk.columns())
                out[f"keys_{cid}"] = batch.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count(F.lit(1)).alias("n"))
        out["partials"] = batch.agg(*aggs).select(F.inline(F.array(*rows)))
        return out

    return outputs


def assemble_results(spark: SparkSession, schema, numbered, work: str) -> DataFrame:
    """Final suite results from the summed partials and the merged key counts."""
    partials = read_epochs(spark, os.path.join(work, "partials"), PARTIAL_DDL)
    sums = partials.groupBy("check_id").agg(
        F.sum("element").alias("e"), F.sum("ignored").alias("m"), F.sum("unexpected").alias("u")
    )
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.first(F.when(F.col("check_id") == 0, F.col("e")), ignorenulls=True), zero)
    structs = []
    for cid, chk in numbered:
        absent = chk.absent(schema)
        if absent:
            structs.append(_result_struct(cid, chk, F.lit(False), observed=F.lit("absent column: " + ",".join(absent))))
        elif chk.level == "schema":
            ok, observed = chk.evaluate(schema)
            structs.append(_result_struct(cid, chk, F.lit(ok), observed=F.lit(observed)))
        elif chk.level == "table":
            structs.append(_result_struct(cid, chk, chk.success(F.col("__n")), observed=F.col("__n").cast("string")))
        elif chk.incomparable(schema):
            structs.append(incomparable_result(cid, chk, schema))
        elif chk.level == "row":
            e, m, u = (F.coalesce(F.col(f"__{x}{cid}"), zero) for x in "emu")
            structs.append(_result_struct(cid, chk, u == 0, e, m, u))
    aggs = [total.alias("__n")]
    for cid, chk in numbered:
        if chk.level == "row" and _judges_rows(chk, schema):
            for x in "emu":
                aggs.append(F.first(F.when(F.col("check_id") == cid, F.col(x)), ignorenulls=True).alias(f"__{x}{cid}"))
    parts = [sums.agg(*aggs).select(F.inline(F.array(*structs)))]
    for cid, chk in numbered:
        if chk.level != "group" or chk.absent(schema):
            continue
        keys = list(chk.columns())
        ddl = ", ".join(f"`{k}` {schema[k].dataType.simpleString()}" for k in keys) + ", n bigint"
        counts = read_epochs(spark, os.path.join(work, f"keys_{cid}"), ddl)
        merged = counts.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.sum("n").alias("c"))
        ignored = reduce(lambda a, b: a & b, [missing(F.col(f"`{k}`"), schema[k].dataType) for k in keys])
        c = F.col("c")
        agg = merged.agg(
            F.coalesce(F.sum(c), zero).alias("n"),
            F.coalesce(F.sum(F.when(ignored, c).otherwise(0)), zero).alias("m"),
            F.coalesce(F.sum(F.when(~ignored & (c > 1), c).otherwise(0)), zero).alias("u"),
        )
        parts.append(agg.select(F.inline(F.array(_result_struct(cid, chk, F.col("u") == 0, F.col("n"), F.col("m"), F.col("u"))))))
    return reduce(lambda a, b: a.unionByName(b), parts).select(*RESULT_FIELDS).orderBy("check_id")


def run_validation_stream(spark: SparkSession, bars_path: str, work: str, checks=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the incremental suite over the rows at ``bars_path``; return the results so far."""
    prepare_session(spark)
    numbered = number_checks(checks if checks is not None else eod_suite())
    stream = read_stream(spark, bars_path, max_files_per_trigger)
    schema = stream.schema
    writer = stream.writeStream.foreachBatch(epoch_sink(_partials(numbered, schema), work))
    run_until_caught_up(writer, os.path.join(work, "checkpoint"))
    return assemble_results(spark, schema, numbered, work)


def streamed_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 18 EOD checks over eod_bars read as a stream."""
    return run_validation_stream(spark, table_path(base_dir, "eod_bars"), run_dir(spark, "eod_stream_validate"))
