WITH parsed AS (
  SELECT DISTINCT list_id, list_kind, nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM (SELECT list_id, list_kind, unnest(CASE WHEN trim(raw_value) LIKE '[%' AND try_cast(trim(raw_value) AS JSON) IS NOT NULL AND json_type(try_cast(trim(raw_value) AS JSON)) = 'ARRAY' THEN CAST(json_extract_string(try_cast(trim(raw_value) AS JSON), '$[*]') AS VARCHAR[]) ELSE string_split(coalesce(raw_value, ''), ',') END) AS item FROM symbol_lists)
  WHERE nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
watch AS (SELECT symbol, count(*) AS lists FROM parsed WHERE list_kind = 'forecast' GROUP BY symbol), d AS (
  SELECT * FROM stock_prices WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
a AS (SELECT symbol, trade_date, close FROM d WHERE symbol IN (SELECT symbol FROM watch)),
cut AS (SELECT CAST(last_day(m) AS DATE) AS cutoff FROM range(DATE '2023-06-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)),
w AS (
  SELECT a.symbol, c.cutoff, a.trade_date, a.close, CAST(a.trade_date - DATE '1970-01-01' AS DOUBLE) AS x
  FROM a JOIN cut c ON a.trade_date BETWEEN c.cutoff - INTERVAL 365 DAY AND c.cutoff
),
fit AS (
  SELECT symbol, cutoff, regr_slope(close, x) AS slope, avg(close) + regr_slope(close, x) * (max(x) - avg(x)) AS intercept,
         max(trade_date) AS last_date
  FROM w GROUP BY symbol, cutoff HAVING min(trade_date) < max(trade_date)
),
steps AS (SELECT symbol, cutoff, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS trade_date, intercept + slope * h AS predicted FROM fit, range(1, 15) t(h))
SELECT s.symbol, s.cutoff, count(a.close) AS n_compared, avg(abs(s.predicted - a.close)) AS mae
FROM steps s LEFT JOIN a ON s.symbol = a.symbol AND s.trade_date = a.trade_date
GROUP BY s.symbol, s.cutoff
