SELECT * FROM stock_prices WHERE trade_date >= DATE '2025-01-01' - INTERVAL 365 DAY
