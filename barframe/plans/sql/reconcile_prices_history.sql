WITH p AS (
  SELECT * FROM stock_prices 
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
h AS (
  SELECT * FROM stock_snapshot WHERE valid_to IS NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY valid_from DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
j AS (
  SELECT coalesce(p.symbol, h.symbol) AS symbol, coalesce(p.trade_date, h.trade_date) AS trade_date,
    CASE WHEN h.symbol IS NULL THEN 'MISSING_IN_HISTORY' WHEN p.symbol IS NULL THEN 'MISSING_IN_PRICES'
         WHEN p.close IS DISTINCT FROM h.close OR p.volume IS DISTINCT FROM h.volume THEN 'CHANGED' END AS issue,
    p.close AS price_close, h.close AS history_close, p.volume AS price_volume, h.volume AS history_volume
  FROM p FULL OUTER JOIN h ON p.symbol = h.symbol AND p.trade_date = h.trade_date
)
SELECT * FROM j WHERE issue IS NOT NULL
