SELECT 'stock_prices' AS table_name, 'trade_date' AS column_name, count(*) FILTER (WHERE trade_date IS NULL) AS failures FROM stock_prices
UNION ALL SELECT 'stock_prices', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM stock_prices
UNION ALL SELECT 'stock_prices', 'close', count(*) FILTER (WHERE close IS NULL) FROM stock_prices
UNION ALL SELECT 'forecasts', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM forecasts
UNION ALL SELECT 'forecasts', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM forecasts
UNION ALL SELECT 'forecasts', 'predicted_close', count(*) FILTER (WHERE predicted_close IS NULL) FROM forecasts
UNION ALL SELECT 'forecasts', 'model_name', count(*) FILTER (WHERE model_name IS NULL) FROM forecasts
UNION ALL SELECT 'forecasts', 'trained_at', count(*) FILTER (WHERE trained_at IS NULL) FROM forecasts
UNION ALL SELECT 'forecasts', 'horizon_d', count(*) FILTER (WHERE horizon_d IS NULL) FROM forecasts
