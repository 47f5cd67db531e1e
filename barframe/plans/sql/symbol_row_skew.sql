SELECT nullif(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '') AS symbol, count(*) AS lines, count(*) / (SELECT count(*) FROM quote_feed) AS share,
       count(DISTINCT batch_id) AS batches
FROM quote_feed GROUP BY 1
