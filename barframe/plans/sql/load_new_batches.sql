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
u AS (
  SELECT batch_id, seq, fetched_at, quote_ts AS date_text, 'IDXA' AS symbol, idxa_open AS open, idxa_high AS high, idxa_low AS low, idxa_close AS close, idxa_adjclose AS adj_close, idxa_volume AS volume FROM quote_wide
  UNION ALL
  SELECT batch_id, seq, fetched_at, quote_ts AS date_text, 'IDXB' AS symbol, idxb_open AS open, idxb_high AS high, idxb_low AS low, idxb_close AS close, idxb_adj_close AS adj_close, idxb_volume AS volume FROM quote_wide
  UNION ALL
  SELECT batch_id, seq, fetched_at, quote_ts AS date_text, 'IDXC' AS symbol, CAST(NULL AS VARCHAR) AS open, CAST(NULL AS VARCHAR) AS high, CAST(NULL AS VARCHAR) AS low, idxc_close AS close, idxc_adjclose AS adj_close, idxc_volume AS volume FROM quote_wide
  UNION ALL
  SELECT batch_id, seq, fetched_at, quote_ts AS date_text, 'IDXD' AS symbol, idxd_open AS open, idxd_high AS high, idxd_low AS low, idxd_close AS close, CAST(NULL AS VARCHAR) AS adj_close, idxd_volume AS volume FROM quote_wide
  UNION ALL
  SELECT batch_id, seq, fetched_at, quote_ts AS date_text, 'IDXE' AS symbol, idxe_open AS open, idxe_high AS high, idxe_low AS low, idxe_close AS close, idxe_adjclose AS adj_close, CAST(NULL AS VARCHAR) AS volume FROM quote_wide
),
dated AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS DATE) WHEN regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[T ]') THEN CAST(try_cast(regexp_replace(replace(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), 'T', ' '), '(Z|[+-]\d{2}(:?\d{2})?)$', '') AS TIMESTAMP) AS DATE) END AS trade_date FROM u),
fb AS (
  SELECT *, NOT bool_or((adj_close IS NOT NULL AND regexp_replace(adj_close, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(adj_close, '^\s+|\s+$', '', 'g')) <> 'nan')) OVER (PARTITION BY batch_id, symbol) AS fallback FROM dated WHERE trade_date IS NOT NULL
),
num AS (
  SELECT batch_id, seq, fetched_at, symbol, trade_date, CASE WHEN regexp_matches(regexp_replace(open, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN regexp_matches(regexp_replace(high, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(high, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN regexp_matches(regexp_replace(low, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low,
         CASE WHEN regexp_matches(regexp_replace(close, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN fallback THEN CASE WHEN regexp_matches(regexp_replace(close, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE) END ELSE CASE WHEN regexp_matches(regexp_replace(adj_close, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(adj_close, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS adj_close,
         CASE WHEN abs(CASE WHEN regexp_matches(regexp_replace(volume, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 9.2e18 AND CASE WHEN regexp_matches(regexp_replace(volume, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(regexp_replace(volume, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN CAST(CASE WHEN regexp_matches(regexp_replace(volume, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS volume
  FROM fb
),
wbars AS (
  SELECT batch_id, symbol, trade_date, open, high, low, close, adj_close, volume FROM num WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, symbol, trade_date ORDER BY seq) = 1
),
wfetch AS (SELECT batch_id, max(fetched_at) AS fetched_at FROM quote_wide GROUP BY batch_id),
every AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, fetched_at, 0 AS kind, batch_id FROM obars
  UNION ALL
  SELECT b.symbol, b.trade_date, b.open, b.high, b.low, b.close, b.adj_close, b.volume, f.fetched_at, 1 AS kind, b.batch_id
  FROM wbars b JOIN wfetch f USING (batch_id)
),
latest AS (
  SELECT *, greatest(CAST(date_trunc('month', fetched_at) + INTERVAL 1 MONTH AS TIMESTAMP), TIMESTAMP '2025-02-01') AS loaded_at FROM every
  WHERE fetched_at < TIMESTAMP '2026-02-01'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, kind DESC, batch_id DESC) = 1
)
SELECT coalesce(s.trade_date, l.trade_date) AS trade_date, coalesce(s.symbol, l.symbol) AS symbol,
       CASE WHEN l.symbol IS NOT NULL THEN l.open ELSE s.open END AS open,
       CASE WHEN l.symbol IS NOT NULL THEN l.high ELSE s.high END AS high,
       CASE WHEN l.symbol IS NOT NULL THEN l.low ELSE s.low END AS low,
       CASE WHEN l.symbol IS NOT NULL THEN l.close ELSE s.close END AS close,
       CASE WHEN l.symbol IS NOT NULL THEN l.adj_close ELSE s.adj_close END AS adj_close,
       CASE WHEN l.symbol IS NOT NULL THEN l.volume ELSE s.volume END AS volume,
       CASE WHEN l.symbol IS NOT NULL THEN l.loaded_at ELSE s.load_ts END AS load_ts
FROM stock_prices s FULL OUTER JOIN latest l ON s.symbol = l.symbol AND s.trade_date = l.trade_date
