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
counts AS (SELECT batch_id, count(*) AS n FROM bars GROUP BY batch_id)
SELECT f.batch_id, f.fetched_at, coalesce(c.n, 0) AS clean_rows,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'EMPTY' ELSE 'LOADED' END AS status
FROM fetches f LEFT JOIN counts c USING (batch_id)
