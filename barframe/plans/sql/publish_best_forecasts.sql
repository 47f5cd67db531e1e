WITH parsed AS (
  SELECT DISTINCT list_id, list_kind, nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM (SELECT list_id, list_kind, unnest(CASE WHEN trim(raw_value) LIKE '[%' AND try_cast(trim(raw_value) AS JSON) IS NOT NULL AND json_type(try_cast(trim(raw_value) AS JSON)) = 'ARRAY' THEN CAST(json_extract_string(try_cast(trim(raw_value) AS JSON), '$[*]') AS VARCHAR[]) ELSE string_split(coalesce(raw_value, ''), ',') END) AS item FROM symbol_lists)
  WHERE nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
watch AS (SELECT symbol, count(*) AS lists FROM parsed WHERE list_kind = 'forecast' GROUP BY symbol),
actual AS (
  SELECT symbol, trade_date AS ts, close FROM stock_prices WHERE symbol IN (SELECT symbol FROM watch)
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY close IS NULL, load_ts DESC NULLS LAST, close DESC) = 1
),
f AS (
  SELECT * FROM forecasts WHERE symbol IN (SELECT symbol FROM watch)
  QUALIFY row_number() OVER (PARTITION BY symbol, ts, model_name ORDER BY trained_at DESC, predicted_close DESC) = 1
),
models AS (SELECT symbol, model_name, max(trained_at) AS trained_at FROM f GROUP BY ALL),
number AS (SELECT symbol, count(*) AS models FROM models GROUP BY symbol),
common AS (
  SELECT f.symbol, f.ts FROM f JOIN actual a ON a.symbol = f.symbol AND a.ts = f.ts AND a.close IS NOT NULL JOIN number n ON n.symbol = f.symbol
  GROUP BY f.symbol, f.ts HAVING count(*) = max(n.models)
),
errors AS (
  SELECT f.symbol, f.model_name, round(avg(abs(f.predicted_close - a.close)), 6) AS error
  FROM f JOIN common c ON c.symbol = f.symbol AND c.ts = f.ts JOIN actual a ON a.symbol = f.symbol AND a.ts = f.ts GROUP BY ALL
),
best AS (
  SELECT m.symbol, m.model_name FROM models m LEFT JOIN errors e ON e.symbol = m.symbol AND e.model_name = m.model_name
  QUALIFY row_number() OVER (PARTITION BY m.symbol ORDER BY e.error, CASE WHEN e.error IS NULL THEN m.trained_at END DESC, m.model_name) = 1
)
SELECT symbol, ts, close, 'ACTUAL' AS source, CAST(NULL AS VARCHAR) AS model_name, TIMESTAMP '2025-01-01 07:00:00' AS load_ts FROM actual
UNION ALL
SELECT f.symbol, f.ts, f.predicted_close, 'FORECAST', f.model_name, TIMESTAMP '2025-01-01 07:00:00'
FROM f JOIN best b ON b.symbol = f.symbol AND b.model_name = f.model_name
