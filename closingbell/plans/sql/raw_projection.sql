SELECT date, symbol, open, high, low, close, volume, adj_close FROM raw_eod
