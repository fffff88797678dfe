WITH judged AS (
  SELECT *, epoch_us(received_at) >= epoch_us(minute_start) + lag_minutes * 60000000::BIGINT AS late
  FROM (SELECT *, unnest([2, 5, 16, 60, 1440]) AS lag_minutes FROM usable_trades)
)
SELECT clock::DATE AS trade_date, lag_minutes, count(*) AS tick_count,
       count(*) FILTER (late) AS late_ticks, count(DISTINCT (symbol, minute_start)) AS bar_count,
       count(DISTINCT (symbol, minute_start)) FILTER (late) AS incomplete_bars
FROM judged
GROUP BY clock::DATE, lag_minutes
