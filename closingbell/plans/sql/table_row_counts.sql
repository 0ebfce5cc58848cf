SELECT 'symbol_listings' AS table_name, count(*) AS row_count, count(*) >= 1 AS success FROM symbol_listings
UNION ALL SELECT 'api_pages', count(*), count(*) >= 1 FROM api_pages
UNION ALL SELECT 'raw_eod', count(*), count(*) >= 1 FROM raw_eod
UNION ALL SELECT 'eod_bars', count(*), count(*) >= 1 FROM eod_bars
UNION ALL SELECT 'eod_bars_legacy', count(*), count(*) >= 1 FROM eod_bars_legacy
UNION ALL SELECT 'check_suites', count(*), count(*) >= 1 FROM check_suites
