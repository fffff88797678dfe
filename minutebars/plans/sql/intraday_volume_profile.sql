WITH totals AS (
  SELECT symbol, count(DISTINCT trade_date) AS days, nullif(sum(volume), 0) AS total
  FROM sound_bars
  GROUP BY symbol
), slots AS (
  SELECT symbol, (hour(date) * 60 + minute(date) // 30 * 30)::INTEGER AS slot_minute,
         count(*) AS bar_count, sum(volume) AS traded
  FROM sound_bars
  GROUP BY ALL
)
SELECT symbol, slot_minute, bar_count, traded / days AS mean_volume, traded / total AS volume_share,
       sum(traded) OVER (PARTITION BY symbol ORDER BY slot_minute) / total AS cumulative_share
FROM slots JOIN totals USING (symbol)
