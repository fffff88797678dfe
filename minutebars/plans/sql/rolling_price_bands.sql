WITH complete AS (
  SELECT symbol, date, avg(close) OVER recent AS moving_average,
         avg(close) OVER recent + 2 * stddev_pop(close) OVER recent AS upper_band,
         avg(close) OVER recent - 2 * stddev_pop(close) OVER recent AS lower_band,
         max(high) OVER recent AS channel_high, min(low) OVER recent AS channel_low
  FROM sound_bars
  WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
  QUALIFY count(*) OVER recent = 20
)
SELECT * FROM (SELECT symbol, date FROM sound_bars) LEFT JOIN complete USING (symbol, date)
