WITH d AS (
  SELECT * FROM stock_prices 
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
t AS (SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_volume DESC NULLS LAST, symbol) AS INTEGER) AS rank FROM t)
SELECT month, rank, symbol, total_volume FROM r WHERE rank <= 10
