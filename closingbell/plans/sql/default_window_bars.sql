SELECT * FROM eod_bars
WHERE date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2025-01-11 00:00:00+00'
