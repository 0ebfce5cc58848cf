"""Fetch bookkeeping over recorded response pages: paging chains, completeness, runs, windows.

All reports start from per-attempt summaries (narrow columns: no bodies
after the gate is computed) and group by request or run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_instant
from closingbell.session import checkpoint_root
from closingbell.sources.pages import counted_attempts, page_summaries, records_of


def chain_positions(pages: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Counted pages of each request, marked ``reached`` when a paging client would fetch them.

    A client starts at offset 0, or where ``starts`` (request_id, start) says, and steps by page_limit while the page it
    gets is good and full.  Call offset start + k * page_limit slot k: the page in
    slot k is reached exactly when slots 0..k-1 all hold good, full pages,
    that is when k is at most the request's first slot that does not.  That
    first slot is the smallest of 0 and every (full slot + 1) that is not a
    full slot itself: an anti-join on (request_id, slot), then a grouped min
    that combines map-side.  No step gathers one request's pages in one
    task, so a request with a very long chain is no hot spot; the final join
    with one row per request is broadcast when AQE measures it small and
    has its skewed partitions split otherwise.

    The summaries (narrow: no bodies) are read by four branches of the plan,
    so they are checkpointed once to the shared checkpoint folder instead of
    gating every body four times; the checkpoint also cuts the lineage back
    to the bodies if an executor is lost later.
    """
    checkpoint_root(pages.sparkSession)
    s = page_summaries(counted_attempts(pages), typed=False).checkpoint(eager=True)
    s = s.join(starts, "request_id", "left") if starts is not None else s.withColumn("start", F.lit(0))
    s = s.withColumn("start", F.coalesce("start", F.lit(0)).cast("bigint"))
    step = F.col("page_offset") - F.col("start")
    aligned = ((step % F.col("page_limit")) == 0) & (step >= 0)
    slot = F.floor(step / F.col("page_limit")).cast("bigint")
    full = F.col("good") & (F.col("n_records") == F.col("page_limit"))
    full_slots = s.where(aligned & full).select("request_id", slot.alias("slot"))
    candidates = full_slots.select("request_id", (F.col("slot") + 1).alias("slot")).unionByName(
        s.select("request_id", F.lit(0).cast("bigint").alias("slot"))
    )
    first_gap = (
        candidates.join(full_slots, on=["request_id", "slot"], how="left_anti")
        .groupBy("request_id")
        .agg(F.min("slot").alias("__gap"))
    )
    return (
        s.join(first_gap, on="request_id", how="left")
        .select("*", full.alias("full"), (aligned & (slot <= F.col("__gap"))).alias("reached"))
        .drop("__gap")
    )


def tried_pages(pages: DataFrame) -> DataFrame:
    """Each recorded page as a client with retries meets it: the last attempt it would make, and how many.

    Attempts answer by number, then page_id, until one is good or none is left.  ``next_offset``
    adds the records received; it is NULL, and ``done`` true, where an empty page or the announced
    total ends the request.
    """
    s = page_summaries(pages, typed=False)
    order = Window.partitionBy("request_id", "page_offset").orderBy("attempt", "page_id")
    answered = F.coalesce(F.max("good").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    last = F.lead("page_id").over(order).isNull()
    s = s.select("*", F.row_number().over(order).alias("tries"), answered.alias("__answered"), last.alias("__last"))
    n = F.coalesce("n_records", F.lit(0))
    following = F.col("page_offset") + n
    done = F.col("good") & ((n == 0) | F.coalesce(following >= F.col("declared_total"), F.lit(False)))
    return s.where("not __answered and (good or __last)").select(
        "request_id", "page_offset", "page_id", "tries", "good", n.alias("records"), done.alias("done"), F.when(F.col("good") & ~done, following).alias("next_offset")
    )


def followed_pages(pages: DataFrame) -> DataFrame:
    """The pages that a client reaches from offset 0 of every request, with ``request_complete``.

    Where a page goes on depends on the records it gave, so a request is a chain of links that
    no formula jumps over.  All chains are followed at once by doubling: in each round the pages
    reached pass the mark on along their links, and every link is replaced by two in a row.  A
    chain of n pages takes about log2(n) joins on (request_id, offset), however many requests
    there are, and no task reads a request as a whole.  Each round is checkpointed, which keeps
    the plan short and lets a lost executor resume from there.
    """
    checkpoint_root(pages.sparkSession)
    links = tried_pages(pages).withColumn("reached", F.col("page_offset") == 0).withColumnRenamed("next_offset", "to").checkpoint()
    while links.where("to is not null").take(1):
        marked = links.where("reached and to is not null").select("request_id", F.col("to").alias("page_offset"), F.lit(True).alias("__mark"))
        second = links.select("request_id", F.col("page_offset").alias("to"), F.col("to").alias("__to"))
        links = (
            links.join(marked, ["request_id", "page_offset"], "left")
            .join(second, ["request_id", "to"], "left")
            .withColumn("reached", F.col("reached") | F.coalesce("__mark", F.lit(False)))
            .withColumn("to", F.col("__to"))
            .drop("__mark", "__to")
            .checkpoint()
        )
    reached = links.where("reached")
    complete = reached.groupBy("request_id").agg(F.max("done").alias("request_complete"))
    return reached.join(complete, "request_id").select("request_id", "page_offset", "page_id", "tries", "good", "records", "request_complete")


def scanned_pages(pages: DataFrame, followed: DataFrame) -> DataFrame:
    """The ``followed`` ones of ``pages``, one row a page, with its last answer as recorded."""
    found = followed.drop("request_id", "page_offset", "good")
    return pages.select("page_id", "request_id", "page_offset", "status", "body").join(found, "page_id").select(
        "request_id", "page_offset", "tries", "status", "body", F.col("records").cast("bigint").alias("records"), "request_complete"
    )


def scanned_bars(pages: DataFrame, followed: DataFrame) -> DataFrame:
    """The bars of the ``followed`` pages; ``request_complete`` is false on all bars of a request cut short."""
    found = followed.where("good").select("page_id", "request_complete")
    records = records_of(pages.join(found.select("page_id"), "page_id", "left_semi"), keep=("page_id", "request_id", "page_offset"))
    return records.join(found, "page_id").select(
        "request_id", "request_complete", "page_offset", "position", parse_instant(F.col("date")).alias("date"),
        "symbol", "open", "high", "low", "close", "volume", "adj_close",
    )


def paged_replay(pages: DataFrame) -> DataFrame:
    """Records a paging client reaches: all of each reached good page (the last one may be short).

    The chain already judged every page, so the bodies are first cut down to
    the reached good pages by a semi-join on page_id and only those are
    decoded; the gate is not evaluated a second time.
    """
    taken = chain_positions(pages).where(F.col("reached") & F.col("good")).select("page_id")
    bodies = pages.join(taken, on="page_id", how="left_semi")
    recs = records_of(bodies, keep=("request_id", "page_offset"), good_only=False)
    return recs.select(
        "request_id", "page_offset", "position", parse_instant(F.col("date")).alias("date"),
        "symbol", "open", "high", "low", "close", "volume", "adj_close",
    )


def resume_points(pages: DataFrame) -> DataFrame:
    """Unfinished requests and the offset from which fetching must resume.

    With m reached full pages, the chain's next offset is m * page_limit.  The
    request is complete when a good short page sits there; otherwise that
    offset is missing or bad and fetching resumes from it.
    """
    chain = chain_positions(pages)
    per_request = chain.groupBy("request_id").agg(
        F.first("symbol").alias("symbol"),
        F.first("date_from").alias("date_from"),
        F.first("date_to").alias("date_to"),
        F.first("page_limit").alias("page_limit"),
        F.count_if(F.col("reached") & F.col("full")).alias("__m"),
        F.max(F.col("reached") & F.col("good") & ~F.col("full")).alias("__complete"),
    )
    return per_request.where(~F.col("__complete")).select(
        "request_id", "symbol", "date_from", "date_to", "page_limit",
        (F.col("__m") * F.col("page_limit")).cast("bigint").alias("next_offset"),
    )


def completed_pages(pages: DataFrame) -> DataFrame:
    """The (request_id, page_offset) pages a resumed ingest must not fetch or ingest again."""
    return chain_positions(pages).where(F.col("reached") & F.col("good")).select("request_id", "page_offset", "page_id")


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Per request: the total the API announced at offset 0 against the records actually received."""
    s = page_summaries(counted_attempts(pages), typed=False)
    per_request = s.groupBy("request_id").agg(
        F.first("symbol").alias("symbol"),
        F.max(F.when((F.col("page_offset") == 0) & F.col("good"), F.col("declared_total"))).alias("declared_total"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("n_records"))), F.lit(0)).cast("bigint").alias("received"),
    )
    complete = F.coalesce(F.col("declared_total") == F.col("received"), F.lit(False))
    return per_request.select("request_id", "symbol", "declared_total", "received", complete.alias("complete"))


def fetch_status_summary(pages: DataFrame) -> DataFrame:
    """Per (run_id, status): attempts, distinct pages, first and last fetch time."""
    return pages.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("request_id", "page_offset").alias("pages"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def overlapping_windows(pages: DataFrame, bucket_days: int = 16) -> DataFrame:
    """Pairs of requests of one run and symbol whose inclusive date windows overlap.

    Two windows overlap exactly when the later one starts inside the earlier
    one, so this is a point-in-interval join: each request is listed once per
    ``bucket_days`` bucket its window touches (the interval side) and once in
    the bucket of its start (the point side), and they meet on (run, symbol,
    bucket).  A point sits in one bucket only, so every pair is compared once,
    and the only candidates that fail the exact test are starts in an
    interval's first or last bucket: the work follows the number of
    overlapping pairs, not the number of requests per symbol.  Windows that
    start on the same day are found from both sides; the lower request_id
    keeps the pair.
    """
    req = pages.select("request_id", "run_id", "symbol", "date_from", "date_to").distinct()
    req = req.where(F.col("date_from") <= F.col("date_to"))
    epoch = F.lit("1970-01-01").cast("date")

    def bucket(day: str):
        return F.floor(F.datediff(day, epoch) / bucket_days).cast("bigint")

    a = req.select("*", F.explode(F.sequence(bucket("date_from"), bucket("date_to"))).alias("bucket")).alias("a")
    b = req.select("*", bucket("date_from").alias("bucket")).alias("b")
    a_from, b_from = F.col("a.date_from"), F.col("b.date_from")
    joined = a.join(
        b,
        on=[
            F.col("a.run_id") == F.col("b.run_id"),
            F.col("a.symbol") == F.col("b.symbol"),
            F.col("a.bucket") == F.col("b.bucket"),
            b_from.between(a_from, F.col("a.date_to")),
            F.col("a.request_id") != F.col("b.request_id"),
            (a_from < b_from) | ((a_from == b_from) & (F.col("a.request_id") < F.col("b.request_id"))),
        ],
    )
    return joined.select(
        F.col("a.run_id").alias("run_id"),
        F.col("a.symbol").alias("symbol"),
        F.least(F.col("a.request_id"), F.col("b.request_id")).alias("request_id_a"),
        F.greatest(F.col("a.request_id"), F.col("b.request_id")).alias("request_id_b"),
        b_from.alias("overlap_from"),
        F.least(F.col("a.date_to"), F.col("b.date_to")).alias("overlap_to"),
    )
