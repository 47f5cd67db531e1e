WITH dates AS (SELECT DISTINCT symbol, trade_date FROM stock_prices WHERE close IS NOT NULL),
pairs AS (SELECT symbol, trade_date AS gap_start, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS gap_end FROM dates),
counted AS (
  SELECT p.symbol, p.gap_start, p.gap_end,
         (SELECT count(*) FROM range(p.gap_start + INTERVAL 1 DAY, p.gap_end, INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5) AS missing_weekdays
  FROM pairs p WHERE gap_end IS NOT NULL
)
SELECT symbol, gap_start, gap_end, CAST(missing_weekdays AS INTEGER) AS missing_weekdays FROM counted WHERE missing_weekdays >= 2
