WITH src AS (
  SELECT * FROM stock_prices 
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
j AS (
  SELECT h.*, s.close AS s_close, s.volume AS s_volume, s.symbol IS NOT NULL AS in_src
  FROM stock_snapshot h LEFT JOIN src s ON h.symbol = s.symbol AND h.trade_date = s.trade_date
),
flags AS (
  SELECT symbol, trade_date,
         bool_or(valid_to IS NULL AND in_src AND (close IS DISTINCT FROM s_close OR volume IS DISTINCT FROM s_volume)) AS changed,
         bool_or(valid_to IS NULL) AS has_open
  FROM j GROUP BY symbol, trade_date
)
SELECT h.trade_date, h.symbol, h.open, h.high, h.low, h.close, h.adj_close, h.volume, h.load_ts, h.scd_id, h.updated_at, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND coalesce(f.changed, false) THEN TIMESTAMP '2026-01-01 07:00:00' ELSE h.valid_to END AS valid_to
FROM stock_snapshot h LEFT JOIN flags f ON h.symbol = f.symbol AND h.trade_date = f.trade_date
UNION ALL
SELECT s.trade_date, s.symbol, s.open, s.high, s.low, s.close, s.adj_close, s.volume, s.load_ts,
       md5(s.symbol || '-' || CAST(s.trade_date AS VARCHAR) || '|' || '2026-01-01 07:00:00') AS scd_id,
       TIMESTAMP '2026-01-01 07:00:00' AS updated_at, TIMESTAMP '2026-01-01 07:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM src s LEFT JOIN flags f ON s.symbol = f.symbol AND s.trade_date = f.trade_date
WHERE f.symbol IS NULL OR f.changed OR NOT f.has_open
