SELECT symbol, trade_date, count(step) AS move_count, sqrt(sum(step * step)) AS volatility,
       max(abs(step)) AS largest_move
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY date)) AS step
      FROM sound_bars)
GROUP BY symbol, trade_date
