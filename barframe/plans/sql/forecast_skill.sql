WITH prep AS (
  SELECT batch_id, seq, fetched_at, symbol AS raw_symbol, quote_ts,
         nullif(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '') AS symbol, CASE WHEN regexp_matches(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g') AS DATE) WHEN regexp_matches(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[T ]') THEN CAST(try_cast(regexp_replace(replace(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g'), 'T', ' '), '(Z|[+-]\d{2}(:?\d{2})?)$', '') AS TIMESTAMP) AS DATE) END AS trade_date,
         CASE WHEN isnan(open) OR lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open, CASE WHEN isnan(high) OR lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high, CASE WHEN isnan(low) OR lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low, CASE WHEN isnan(close) OR lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) OR lower(CAST(adj_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close, CASE WHEN isnan(volume) OR lower(CAST(volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE volume END AS volume
  FROM quote_feed
),
usable AS (SELECT * FROM prep WHERE symbol IS NOT NULL AND trade_date IS NOT NULL),
filled AS (
  SELECT *, count(adj_close) OVER (PARTITION BY batch_id, symbol) = 0 AS filled FROM usable
),
typed AS (
  SELECT batch_id, seq, symbol, trade_date, open, high, low, close,
         CASE WHEN filled THEN close ELSE adj_close END AS adj_close,
         CASE WHEN abs(volume) < 9.2e18 AND volume = floor(volume) THEN CAST(volume AS BIGINT) END AS volume
  FROM filled WHERE close IS NOT NULL
),
bars AS (
  SELECT batch_id, symbol, trade_date, open, high, low, close, adj_close, volume
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY batch_id, symbol, trade_date ORDER BY seq) = 1
),
fetches AS (SELECT batch_id, max(fetched_at) AS fetched_at FROM quote_feed GROUP BY batch_id),
obars AS (SELECT b.*, f.fetched_at FROM bars b JOIN fetches f USING (batch_id)),
latest AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume FROM obars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, batch_id DESC) = 1
),
loaded AS (
SELECT coalesce(s.trade_date, l.trade_date) AS trade_date, coalesce(s.symbol, l.symbol) AS symbol,
       CASE WHEN l.symbol IS NOT NULL THEN l.open ELSE s.open END AS open,
       CASE WHEN l.symbol IS NOT NULL THEN l.high ELSE s.high END AS high,
       CASE WHEN l.symbol IS NOT NULL THEN l.low ELSE s.low END AS low,
       CASE WHEN l.symbol IS NOT NULL THEN l.close ELSE s.close END AS close,
       CASE WHEN l.symbol IS NOT NULL THEN l.adj_close ELSE s.adj_close END AS adj_close,
       CASE WHEN l.symbol IS NOT NULL THEN l.volume ELSE s.volume END AS volume,
       CASE WHEN l.symbol IS NOT NULL THEN TIMESTAMP '2026-01-01 07:00:00' ELSE s.load_ts END AS load_ts
FROM stock_prices s FULL OUTER JOIN latest l ON s.symbol = l.symbol AND s.trade_date = l.trade_date
),
closes AS (
  SELECT symbol, trade_date, close FROM loaded WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC) = 1
),
f AS (
  SELECT *, CAST(trained_at AS DATE) AS run_day FROM forecasts
  QUALIFY row_number() OVER (PARTITION BY symbol, ts, model_name ORDER BY trained_at DESC, predicted_close DESC) = 1
),
p AS (
  SELECT f.model_name, CAST(f.ts - f.run_day AS INTEGER) AS lead_d, f.predicted_close, a.close AS actual, n.close AS naive
  FROM f JOIN closes a ON a.symbol = f.symbol AND a.trade_date = f.ts AND a.close > 0
  ASOF JOIN closes n ON n.symbol = f.symbol AND n.trade_date <= f.run_day
  WHERE f.ts > f.run_day
),
s AS (
  SELECT model_name, lead_d, count(*) AS n, avg(abs(predicted_close - actual) / actual) AS error, avg(abs(naive - actual) / actual) AS naive_error
  FROM p GROUP BY ALL
)
SELECT *, 1 - error / nullif(naive_error, 0) AS skill FROM s
