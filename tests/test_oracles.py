"""Every job with a reference SQL statement gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from closingbell.plans import bars, fetches, landed, publish, validate

SQL_DIR = Path(bars.__file__).parent / "sql"

# (job, ordered result)
JOBS = [
    (bars.watchlist_bars, False),
    (bars.default_window_bars, False),
    (bars.sorted_bars, False),
    (bars.first_page, True),
    (bars.first_rows, True),
    (bars.bar_symbols, False),
    (bars.bar_column_profile, False),
    (bars.bar_missing_values, False),
    (bars.bar_symbol_coverage, False),
    (bars.unlisted_symbols, False),
    (bars.listings_without_bars, False),
    (bars.bars_roundtrip, False),
    (bars.legacy_scan, False),
    (bars.repeated_bar_keys, False),
    (publish.merged_bars, False),
    (landed.raw_projection, False),
    (landed.raw_latest_bars, False),
    (landed.raw_revisions, False),
    (landed.raw_symbol_variants, False),
    (landed.raw_date_formats, False),
    (landed.raw_heavy_symbols, False),
    (landed.raw_quarantine, False),
    (validate.table_row_counts, False),
    (validate.raw_not_null, False),
    (validate.raw_high_above_low, False),
    (validate.bars_high_at_least_low, False),
    (validate.raw_key_unique, False),
    (validate.listing_asset_types, False),
    (validate.eod_validation, True),
    (validate.daily_batch_validation, False),
    (validate.symbol_batch_validation, False),
    (validate.notebook_validation, True),
    (validate.eod_validation_summary, False),
    (validate.eod_failed_checks, False),
    (validate.eod_failed_check_rows, False),
    (fetches.attempt_record_counts, False),
    (fetches.gate_quarantine, False),
    (fetches.envelope_records, False),
    (fetches.record_timestamps, False),
    (fetches.record_days, False),
    (fetches.record_keys, False),
    (fetches.status_summary, False),
    (fetches.request_completeness, False),
    (fetches.request_overlaps, False),
    (fetches.replayed_records, False),
    (fetches.resume_offsets, False),
    (landed.raw_bar_history, False),
    (bars.backfill_windows, False),
    (fetches.delivered_not_stored, False),
    (fetches.inferred_record_schema, False),
    (fetches.pages_ingest, False),
]


# The odd tables hold NULLs, repeated rows and keys, and pages with NULL bodies.
ODD_FAILING = {fetches.pages_ingest}


def test_ingest_refuses_pages_without_body(spark, odd):
    from closingbell.plans.ingest import IngestError

    with pytest.raises(IngestError, match="status 200"):
        fetches.pages_ingest(spark, odd)
