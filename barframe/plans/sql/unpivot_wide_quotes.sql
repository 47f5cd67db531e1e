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
)
SELECT batch_id, seq, date_text, symbol, open, high, low, close, adj_close, volume FROM u
