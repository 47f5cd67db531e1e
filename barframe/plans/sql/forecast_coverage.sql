WITH parsed AS (
  SELECT DISTINCT list_id, list_kind, nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM (SELECT list_id, list_kind, unnest(CASE WHEN trim(raw_value) LIKE '[%' AND try_cast(trim(raw_value) AS JSON) IS NOT NULL AND json_type(try_cast(trim(raw_value) AS JSON)) = 'ARRAY' THEN CAST(json_extract_string(try_cast(trim(raw_value) AS JSON), '$[*]') AS VARCHAR[]) ELSE string_split(coalesce(raw_value, ''), ',') END) AS item FROM symbol_lists)
  WHERE nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
watch AS (SELECT symbol, count(*) AS lists FROM parsed WHERE list_kind = 'forecast' GROUP BY symbol),
per AS (SELECT symbol, max(ts) AS last_forecast_ts, bool_or(ts >= DATE '2024-12-28') AS covered FROM forecasts GROUP BY symbol)
SELECT w.symbol, p.last_forecast_ts FROM watch w LEFT JOIN per p USING (symbol) WHERE NOT coalesce(p.covered, false)
