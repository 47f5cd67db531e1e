SELECT symbol, trade_date, load_ts, rule FROM (
  SELECT symbol, trade_date, load_ts,
    CASE WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
              OR coalesce(close <= 0, false) OR coalesce(adj_close <= 0, false) THEN 'NON_POSITIVE'
         WHEN coalesce(high < open, false) OR coalesce(high < close, false) OR coalesce(high < low, false) THEN 'HIGH_TOO_LOW'
         WHEN coalesce(low > open, false) OR coalesce(low > close, false) THEN 'LOW_TOO_HIGH'
         WHEN coalesce(volume < 0, false) THEN 'NEGATIVE_VOLUME' END AS rule
  FROM stock_prices
) WHERE rule IS NOT NULL
