WITH parsed AS (
  SELECT DISTINCT list_id, list_kind, nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM (SELECT list_id, list_kind, unnest(CASE WHEN trim(raw_value) LIKE '[%' AND try_cast(trim(raw_value) AS JSON) IS NOT NULL AND json_type(try_cast(trim(raw_value) AS JSON)) = 'ARRAY' THEN CAST(json_extract_string(try_cast(trim(raw_value) AS JSON), '$[*]') AS VARCHAR[]) ELSE string_split(coalesce(raw_value, ''), ',') END) AS item FROM symbol_lists)
  WHERE nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
watch AS (SELECT symbol, count(*) AS lists FROM parsed WHERE list_kind = 'forecast' GROUP BY symbol),
train AS (
  SELECT p.symbol, p.trade_date, p.close FROM stock_prices p
  WHERE p.close IS NOT NULL AND p.trade_date >= DATE '2025-01-01' - INTERVAL 365 DAY
    AND p.symbol IN (SELECT symbol FROM watch)
),
fit AS (
  SELECT symbol, regr_slope(close, x) AS slope,
         avg(close) + regr_slope(close, x) * (max(x) - avg(x)) AS intercept,
         count(*) AS n_points, max(trade_date) AS last_date
  FROM (SELECT *, CAST(trade_date - DATE '1970-01-01' AS DOUBLE) AS x FROM train)
  GROUP BY symbol HAVING min(trade_date) < max(trade_date)
),
fc AS (
  SELECT symbol, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS ts, intercept + slope * h AS predicted_close,
         'trend_v1' AS model_name, TIMESTAMP '2025-01-01 07:00:00' AS trained_at, CAST(14 AS INTEGER) AS horizon_d,
         TIMESTAMP '2025-01-01 07:00:00' AS load_ts
  FROM fit, range(1, 15) t(h)
)
SELECT symbol, slope, intercept, n_points, last_date FROM fit
