-- The return from each daily close to the symbol's next.
SELECT symbol, trade_date, close,
       close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
FROM daily_prices
QUALIFY daily_return IS NOT NULL
