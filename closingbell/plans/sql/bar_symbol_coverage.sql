SELECT symbol, count(*) AS bars, count(DISTINCT date) AS dates, min(date) AS first_date, max(date) AS last_date
FROM eod_bars WHERE symbol IS NOT NULL GROUP BY symbol
