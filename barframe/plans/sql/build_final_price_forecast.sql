WITH parsed AS (
  SELECT DISTINCT list_id, list_kind, nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM (SELECT list_id, list_kind, unnest(CASE WHEN trim(raw_value) LIKE '[%' AND try_cast(trim(raw_value) AS JSON) IS NOT NULL AND json_type(try_cast(trim(raw_value) AS JSON)) = 'ARRAY' THEN CAST(json_extract_string(try_cast(trim(raw_value) AS JSON), '$[*]') AS VARCHAR[]) ELSE string_split(coalesce(raw_value, ''), ',') END) AS item FROM symbol_lists)
  WHERE nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
watch AS (SELECT symbol, count(*) AS lists FROM parsed WHERE list_kind = 'forecast' GROUP BY symbol),
final AS (
  SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, CAST(NULL AS VARCHAR) AS model_name, TIMESTAMP '2025-01-01 07:00:00' AS load_ts
  FROM stock_prices WHERE symbol IN (SELECT symbol FROM watch)
  UNION ALL
  SELECT symbol, ts, predicted_close, 'FORECAST', model_name, TIMESTAMP '2025-01-01 07:00:00'
  FROM forecasts WHERE symbol IN (SELECT symbol FROM watch)
)
SELECT * FROM final
