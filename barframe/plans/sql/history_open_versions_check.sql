WITH ids AS (SELECT scd_id, count(*) AS n FROM stock_snapshot GROUP BY scd_id),
v AS (SELECT s.*, i.n AS id_rows, row_number() OVER () AS vid FROM stock_snapshot s LEFT JOIN ids i USING (scd_id)),
good AS (SELECT * FROM v WHERE valid_to IS NULL OR valid_to > valid_from),
ov AS (
  SELECT a.symbol, a.trade_date, count(*) AS overlaps FROM good a JOIN good b
    ON a.symbol = b.symbol AND a.trade_date = b.trade_date AND a.vid < b.vid
   AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31') AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
  GROUP BY a.symbol, a.trade_date
),
k AS (
  SELECT symbol, trade_date, count(*) FILTER (WHERE valid_to IS NULL) AS open_versions,
         count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS bad_intervals,
         count(*) FILTER (WHERE id_rows > 1) AS repeated_ids
  FROM v GROUP BY symbol, trade_date
)
SELECT k.symbol, k.trade_date, k.open_versions, coalesce(ov.overlaps, 0) AS overlaps, k.bad_intervals, k.repeated_ids
FROM k LEFT JOIN ov USING (symbol, trade_date)
WHERE k.open_versions <> 1 OR coalesce(ov.overlaps, 0) > 0 OR k.bad_intervals > 0 OR k.repeated_ids > 0
