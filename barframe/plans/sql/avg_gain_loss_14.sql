WITH d AS (
  SELECT * FROM stock_prices WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
c AS (
  SELECT symbol, trade_date, close,
         close - lag(close) OVER w AS price_change,
         avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
         close - lag(close, 10) OVER w AS price_momentum
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
g AS (
  SELECT *, CASE WHEN price_change > 0 THEN price_change ELSE 0.0 END AS gain,
            CASE WHEN price_change < 0 THEN -price_change ELSE 0.0 END AS loss
  FROM c
),
r AS (
  SELECT *, avg(gain) OVER w14 AS avg_gain, avg(loss) OVER w14 AS avg_loss
  FROM g WINDOW w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
ind AS (
  SELECT trade_date, symbol, close, ma_20, price_momentum,
         CASE WHEN avg_loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + avg_gain / avg_loss) END AS rsi_14,
         TIMESTAMP '2026-01-01 07:00:00' AS load_ts, price_change, gain, loss, avg_gain, avg_loss
  FROM r
)
SELECT symbol, trade_date, avg_gain, avg_loss FROM ind
