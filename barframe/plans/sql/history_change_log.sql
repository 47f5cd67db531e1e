SELECT c.symbol, c.trade_date, c.valid_to AS changed_at, c.close AS old_close, n.close AS new_close,
       c.volume AS old_volume, n.volume AS new_volume
FROM stock_snapshot c JOIN stock_snapshot n
  ON c.symbol = n.symbol AND c.trade_date = n.trade_date AND n.valid_from = c.valid_to
WHERE c.valid_to IS NOT NULL
