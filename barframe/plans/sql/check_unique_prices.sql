SELECT symbol, trade_date, count(*) AS copies, count(DISTINCT close) AS distinct_closes
FROM stock_prices GROUP BY symbol, trade_date HAVING count(*) > 1
