SELECT bar_interval, symbol, bar_start, arg_min(open, date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, date) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['5m', '15m', '1h', '1wk', '1mo']) AS bar_interval,
             unnest([time_bucket(INTERVAL 5 MINUTE, date), time_bucket(INTERVAL 15 MINUTE, date),
                     date_trunc('hour', date), date_trunc('week', date),
                     date_trunc('month', date)]) AS bar_start
      FROM sound_bars)
GROUP BY bar_interval, symbol, bar_start
