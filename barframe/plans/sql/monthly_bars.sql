WITH d AS (
  SELECT * FROM stock_prices WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
)
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS days,
       first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY trade_date) AS close,
       CAST(sum(volume) AS BIGINT) AS volume
FROM d GROUP BY 1, 2
