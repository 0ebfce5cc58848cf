-- Offending eod_bars rows of each failing row-level check of the EOD suite.
-- NaN is tested on the text form: DuckDB folds isnan() in WHERE clauses to false from Parquet statistics.
WITH dup AS (
  SELECT date, symbol FROM eod_bars WHERE NOT (date IS NULL AND symbol IS NULL)
  GROUP BY date, symbol HAVING count(*) > 1)
SELECT 2 AS check_id, * FROM eod_bars WHERE date IS NULL
UNION ALL SELECT 3, * FROM eod_bars WHERE symbol IS NULL
UNION ALL SELECT 4, * FROM eod_bars WHERE open IS NULL OR (open::VARCHAR = 'nan')
UNION ALL SELECT 5, * FROM eod_bars WHERE close IS NULL OR (close::VARCHAR = 'nan')
UNION ALL SELECT 6, * FROM eod_bars WHERE volume IS NULL OR (volume::VARCHAR = 'nan')
UNION ALL SELECT 15, * FROM eod_bars
  WHERE NOT ((high IS NULL OR (high::VARCHAR = 'nan')) AND (low IS NULL OR (low::VARCHAR = 'nan')))
    AND ((high IS NULL OR (high::VARCHAR = 'nan')) OR (low IS NULL OR (low::VARCHAR = 'nan')) OR high <= low)
UNION ALL SELECT 16, b.* FROM eod_bars b JOIN dup d ON b.date IS NOT DISTINCT FROM d.date AND b.symbol IS NOT DISTINCT FROM d.symbol
UNION ALL SELECT 18, * FROM eod_bars
  WHERE symbol IS NOT NULL AND symbol NOT IN ('AAPL', 'MSFT', 'AMZN', 'GOOGL', 'META', 'NVDA', 'TSLA')
