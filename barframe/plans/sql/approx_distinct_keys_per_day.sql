WITH prep AS (
  SELECT batch_id, seq, fetched_at, symbol AS raw_symbol, quote_ts,
         nullif(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '') AS symbol, CASE WHEN regexp_matches(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g') AS DATE) WHEN regexp_matches(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[T ]') THEN CAST(try_cast(regexp_replace(replace(regexp_replace(quote_ts, '^\s+|\s+$', '', 'g'), 'T', ' '), '(Z|[+-]\d{2}(:?\d{2})?)$', '') AS TIMESTAMP) AS DATE) END AS trade_date,
         CASE WHEN isnan(open) OR lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open, CASE WHEN isnan(high) OR lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high, CASE WHEN isnan(low) OR lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low, CASE WHEN isnan(close) OR lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) OR lower(CAST(adj_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close, CASE WHEN isnan(volume) OR lower(CAST(volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE volume END AS volume
  FROM quote_feed
)
SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*) AS lines, count(DISTINCT (symbol, trade_date)) AS distinct_keys
FROM prep WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
GROUP BY 1
