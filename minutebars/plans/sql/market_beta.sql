SELECT symbol, count(*) AS day_count,
       if(count(DISTINCT market) > 1, regr_slope(daily_return, market), NULL) AS beta,
       if(count(DISTINCT market) > 1, regr_intercept(daily_return, market), NULL) AS alpha,
       if(count(DISTINCT market) > 1 AND count(DISTINCT daily_return) > 1,
          corr(daily_return, market), NULL) AS correlation
FROM (SELECT *, median(daily_return) OVER (PARTITION BY trade_date) AS market FROM known_returns)
GROUP BY symbol
HAVING count(*) >= 10
