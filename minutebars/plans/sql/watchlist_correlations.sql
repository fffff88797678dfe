SELECT w.symbol AS watch_symbol, r.symbol, count(*) AS day_count,
       if(count(DISTINCT w.daily_return) > 1 AND count(DISTINCT r.daily_return) > 1,
          corr(w.daily_return, r.daily_return), NULL) AS correlation
FROM known_returns w JOIN known_returns r ON r.trade_date = w.trade_date AND r.symbol <> w.symbol
WHERE w.symbol IN (SELECT symbol FROM watchlist)
GROUP BY w.symbol, r.symbol
HAVING count(*) >= 20
