SELECT * FROM eod_bars WHERE symbol IN ('AAPL', 'MSFT', 'AMZN', 'NVDA', 'GOOGL', 'META', 'TSLA')
