SELECT *, turnover / nullif(volume, 0) AS vwap FROM daily_prices
