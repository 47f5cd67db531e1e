WITH d AS (
  SELECT * FROM stock_prices WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
s AS (SELECT symbol, trade_date, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close, close FROM d WHERE close > 0)
SELECT symbol, trade_date, prev_close, close, prev_close / close AS ratio FROM s
WHERE prev_close IS NOT NULL AND (prev_close / close >= 1.8 OR prev_close / close <= 0.55)
