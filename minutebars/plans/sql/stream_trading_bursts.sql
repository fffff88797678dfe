WITH paused AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts, tick_id)) AS pause
  FROM usable_trades
  WHERE epoch_us(received_at) - epoch_us(ts) < 16 * 60000000
), numbered AS (
  SELECT *, count(*) FILTER (pause > 5 * 60000000) OVER (PARTITION BY symbol ORDER BY ts, tick_id)
              AS burst
  FROM paused
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, first(price ORDER BY ts, tick_id) AS open,
       last(price ORDER BY ts, tick_id) AS close, count(*) AS tick_count,
       sum(shares)::BIGINT AS shares
FROM numbered
GROUP BY symbol, burst
