SELECT trade_date, sector, country, currency, week(trade_date)::INTEGER AS week,
       (dayofweek(trade_date) + 1)::INTEGER AS weekday, count(DISTINCT symbol) AS symbol_count,
       count(*) AS bar_count, sum(volume) AS volume, sum(close * volume) AS turnover
FROM sound_bars LEFT JOIN stock_info USING (symbol) LEFT JOIN exchange_info USING (exchange)
GROUP BY trade_date, sector, country, currency
