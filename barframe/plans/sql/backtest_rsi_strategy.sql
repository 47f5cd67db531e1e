WITH zones AS (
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
SELECT symbol, trade_date, rsi_14, CASE WHEN round(rsi_14, 6) > 70 THEN 'OVERBOUGHT' WHEN round(rsi_14, 6) < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS zone FROM ind
),
d AS (
  SELECT * FROM stock_prices WHERE adj_close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
rets AS (
  SELECT symbol, trade_date, adj_close / prev - 1 AS ret FROM (
    SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM d
  ) WHERE prev > 0
),
events AS (
  SELECT symbol, trade_date, zone, lag(zone) OVER (PARTITION BY symbol ORDER BY trade_date) AS before FROM zones WHERE zone <> 'NEUTRAL'
),
trades AS (SELECT * FROM events WHERE zone = 'OVERSOLD' AND before IS DISTINCT FROM 'OVERSOLD' OR zone = 'OVERBOUGHT' AND before = 'OVERSOLD'),
spans AS (SELECT symbol, zone, trade_date AS bought, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS sold FROM trades),
earned AS (
  SELECT r.symbol, r.ret FROM rets r JOIN spans s ON s.symbol = r.symbol AND s.zone = 'OVERSOLD'
    AND r.trade_date > s.bought AND (s.sold IS NULL OR r.trade_date <= s.sold)
)
SELECT z.symbol,
       (SELECT count(*) FROM trades t WHERE t.symbol = z.symbol AND t.zone = 'OVERSOLD') AS buys,
       (SELECT count(*) FROM trades t WHERE t.symbol = z.symbol AND t.zone = 'OVERBOUGHT') AS sells,
       (SELECT count(*) FROM earned e WHERE e.symbol = z.symbol) AS days_held,
       coalesce((SELECT product(1 + e.ret) FROM earned e WHERE e.symbol = z.symbol), 1) - 1 AS strategy_ret,
       coalesce((SELECT product(1 + r.ret) FROM rets r WHERE r.symbol = z.symbol), 1) - 1 AS hold_ret
FROM (SELECT DISTINCT symbol FROM zones) z
