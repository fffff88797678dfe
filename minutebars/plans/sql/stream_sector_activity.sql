SELECT timezone('UTC', time_bucket(INTERVAL 5 MINUTE, timezone('UTC', ts)) - to_minutes(back))
         AS window_start,
       sector, exchange, count(*) AS tick_count, sum(shares)::BIGINT AS shares,
       sum(price * shares) AS turnover
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM usable_trades) LEFT JOIN stock_info USING (symbol)
WHERE epoch_us(received_at) - epoch_us(ts) < 16 * 60000000
GROUP BY window_start, sector, exchange
