SELECT symbol, ts, model_name, count(*) AS copies FROM forecasts GROUP BY symbol, ts, model_name HAVING count(*) > 1
