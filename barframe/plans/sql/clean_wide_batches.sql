WITH u AS (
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
wfetch AS (SELECT batch_id, max(fetched_at) AS fetched_at FROM quote_wide GROUP BY batch_id)
SELECT * FROM wbars
