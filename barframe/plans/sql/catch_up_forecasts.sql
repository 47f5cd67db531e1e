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
parsed AS (
  SELECT DISTINCT list_id, list_kind, nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM (SELECT list_id, list_kind, unnest(CASE WHEN trim(raw_value) LIKE '[%' AND try_cast(trim(raw_value) AS JSON) IS NOT NULL AND json_type(try_cast(trim(raw_value) AS JSON)) = 'ARRAY' THEN CAST(json_extract_string(try_cast(trim(raw_value) AS JSON), '$[*]') AS VARCHAR[]) ELSE string_split(coalesce(raw_value, ''), ',') END) AS item FROM symbol_lists)
  WHERE nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
watch AS (SELECT symbol, count(*) AS lists FROM parsed WHERE list_kind = 'forecast' GROUP BY symbol),
runs AS (SELECT CAST(DATE '2025-01-03' + CAST(7 * k AS INTEGER) AS DATE) AS run FROM range(0, 52) t(k)),
train AS (
  SELECT r.run, p.symbol, p.trade_date, p.close, CAST(p.trade_date - DATE '2025-01-01' AS DOUBLE) AS x
  FROM loaded p JOIN runs r ON p.trade_date >= r.run - 365 AND p.trade_date < r.run
  WHERE p.close IS NOT NULL AND p.symbol IN (SELECT symbol FROM watch)
),
fit AS (
  SELECT run, symbol, regr_slope(close, x) AS slope, avg(close) + regr_slope(close, x) * (max(x) - avg(x)) AS intercept, max(trade_date) AS last_date
  FROM train GROUP BY run, symbol HAVING min(trade_date) < max(trade_date)
),
fc AS (
  SELECT symbol, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS ts, intercept + slope * h AS predicted_close, 'trend_v1' AS model_name,
         run + INTERVAL 7 HOUR AS trained_at, CAST(14 AS INTEGER) AS horizon_d, run + INTERVAL 7 HOUR AS load_ts
  FROM fit, range(1, 15) t(h)
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY run DESC) = 1
),
merged AS (
  SELECT coalesce(s.symbol, n.symbol) AS symbol, coalesce(s.ts, n.ts) AS ts,
         CASE WHEN n.symbol IS NOT NULL THEN n.predicted_close ELSE s.predicted_close END AS predicted_close,
         coalesce(s.model_name, n.model_name) AS model_name,
         CASE WHEN n.symbol IS NOT NULL THEN n.trained_at ELSE s.trained_at END AS trained_at,
         CASE WHEN n.symbol IS NOT NULL THEN n.horizon_d ELSE s.horizon_d END AS horizon_d,
         CASE WHEN n.symbol IS NOT NULL THEN n.load_ts ELSE s.load_ts END AS load_ts
  FROM forecasts s FULL OUTER JOIN fc n ON s.symbol = n.symbol AND s.ts = n.ts AND s.model_name = n.model_name
)
SELECT * FROM merged
