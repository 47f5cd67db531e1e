WITH d AS (
  SELECT * FROM stock_prices WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
)
SELECT f.symbol, f.model_name, count(*) AS n, avg(abs(f.predicted_close - d.close)) AS mae,
       avg(CASE WHEN d.close <> 0 THEN abs(f.predicted_close - d.close) / abs(d.close) END) AS mape
FROM forecasts f JOIN d ON f.symbol = d.symbol AND f.ts = d.trade_date
GROUP BY f.symbol, f.model_name
