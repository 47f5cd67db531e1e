SELECT trade_date, symbol, open, high, low, close, adj_close, volume FROM stock_snapshot
WHERE valid_from <= TIMESTAMP '2024-09-01 00:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-09-01 00:00:00')
