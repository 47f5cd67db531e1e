SELECT symbol AS raw_symbol, nullif(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '') AS symbol, count(*) AS lines FROM quote_feed WHERE symbol IS NOT NULL GROUP BY 1
