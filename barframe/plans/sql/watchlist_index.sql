WITH d AS (
  SELECT * FROM stock_prices WHERE adj_close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
rets AS (
  SELECT symbol, trade_date, adj_close / prev - 1 AS ret FROM (
    SELECT symbol, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM d
  ) WHERE prev > 0
),
parsed AS (
  SELECT DISTINCT list_id, list_kind, nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM (SELECT list_id, list_kind, unnest(CASE WHEN trim(raw_value) LIKE '[%' AND try_cast(trim(raw_value) AS JSON) IS NOT NULL AND json_type(try_cast(trim(raw_value) AS JSON)) = 'ARRAY' THEN CAST(json_extract_string(try_cast(trim(raw_value) AS JSON), '$[*]') AS VARCHAR[]) ELSE string_split(coalesce(raw_value, ''), ',') END) AS item FROM symbol_lists)
  WHERE nullif(upper(regexp_replace(item, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
daily AS (
  SELECT list_id, trade_date, count(*) AS members, avg(ret) AS ret FROM rets JOIN parsed USING (symbol) GROUP BY ALL
)
SELECT d.list_id, d.trade_date, d.members, d.ret, 100 * (
  SELECT product(1 + e.ret) FROM daily e WHERE e.list_id = d.list_id AND e.trade_date <= d.trade_date) AS level
FROM daily d
