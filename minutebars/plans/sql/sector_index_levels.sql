SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM (SELECT sector, trade_date, count(*) AS member_count, avg(daily_return) AS mean_return
      FROM known_returns JOIN stock_info USING (symbol)
      WHERE sector IS NOT NULL
      GROUP BY sector, trade_date)
