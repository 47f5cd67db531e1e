WITH parsed AS (
  SELECT DISTINCT list_id, list_kind, nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM (SELECT list_id, list_kind, unnest(CASE WHEN trim(raw_value) LIKE '[%' AND try_cast(trim(raw_value) AS JSON) IS NOT NULL AND json_type(try_cast(trim(raw_value) AS JSON)) = 'ARRAY' THEN CAST(json_extract_string(try_cast(trim(raw_value) AS JSON), '$[*]') AS VARCHAR[]) ELSE string_split(coalesce(raw_value, ''), ',') END) AS item FROM symbol_lists)
  WHERE nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
tickers AS (SELECT DISTINCT symbol FROM parsed WHERE list_kind = 'ingest'),
l AS (SELECT batch_id, seq, nullif(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '') AS symbol, CASE WHEN regexp_matches(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g') AS DATE) WHEN regexp_matches(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[T ]') THEN CAST(try_cast(regexp_replace(replace(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g'), 'T', ' '), '(Z|[+-]\d{2}(:?\d{2})?)$', '') AS TIMESTAMP) AS DATE) END AS trade_date, open, high, low, close, adj_close, volume FROM quote_feed)
SELECT * FROM l WHERE trade_date >= DATE '2025-01-01' AND trade_date < DATE '2026-01-01'
  AND symbol IN (SELECT symbol FROM tickers)
