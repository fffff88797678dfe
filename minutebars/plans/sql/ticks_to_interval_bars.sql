SELECT bar_interval, symbol, bar_start, timezone('Europe/Warsaw', bar_start) AS date,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, sum(shares)::DOUBLE AS volume,
       count(*) AS tick_count
FROM (SELECT *, unnest(['1m', '1h', '1d']) AS bar_interval,
             unnest([minute_start, timezone('UTC', date_trunc('hour', timezone('UTC', ts))),
                     timezone('Europe/Warsaw', clock::DATE::TIMESTAMP)]) AS bar_start
      FROM usable_trades)
GROUP BY bar_interval, symbol, bar_start
