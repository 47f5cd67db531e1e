WITH parsed AS (
  SELECT DISTINCT list_id, list_kind, nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM (SELECT list_id, list_kind, unnest(CASE WHEN trim(raw_value) LIKE '[%' AND try_cast(trim(raw_value) AS JSON) IS NOT NULL AND json_type(try_cast(trim(raw_value) AS JSON)) = 'ARRAY' THEN CAST(json_extract_string(try_cast(trim(raw_value) AS JSON), '$[*]') AS VARCHAR[]) ELSE string_split(coalesce(raw_value, ''), ',') END) AS item FROM symbol_lists)
  WHERE nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
watch AS (SELECT symbol, count(*) AS lists FROM parsed WHERE list_kind = 'forecast' GROUP BY symbol),
last AS (SELECT symbol, max(trade_date) AS last_date FROM stock_prices WHERE close IS NOT NULL GROUP BY symbol)
SELECT w.symbol, l.last_date, CAST(DATE '2025-01-01' - l.last_date AS INTEGER) AS days_stale
FROM watch w LEFT JOIN last l USING (symbol)
WHERE l.last_date IS NULL OR DATE '2025-01-01' - l.last_date > 5
