SELECT exchange, ['all', 'year', 'quarter', 'month', 'day'][depth] AS grain,
       if(depth > 1, year(date), NULL)::INTEGER AS year,
       if(depth > 2, quarter(date), NULL)::INTEGER AS quarter,
       if(depth > 3, month(date), NULL)::INTEGER AS month,
       if(depth > 4, day(date), NULL)::INTEGER AS day,
       count(DISTINCT symbol) AS symbol_count, count(*) AS bar_count, sum(volume) AS volume,
       sum(close * volume) AS turnover
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS depth FROM sound_bars) LEFT JOIN stock_info USING (symbol)
GROUP BY ALL
