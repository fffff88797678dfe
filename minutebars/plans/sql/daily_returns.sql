SELECT symbol, trade_date, lag(trade_date) OVER days AS previous_date, close,
       close / lag(close) OVER days - 1 AS daily_return,
       open / lag(close) OVER days - 1 AS overnight_return, close / open - 1 AS intraday_return
FROM daily_prices
WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
