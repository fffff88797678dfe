WITH whole AS (
  SELECT * FROM sound_bars WHERE date = date_trunc('minute', date)
), grid AS (
  SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 MINUTE)) AS date
  FROM whole
  GROUP BY symbol, trade_date
)
SELECT g.symbol, g.date, close, CASE WHEN g.date = b.date THEN volume ELSE 0 END AS volume,
       date_diff('minute', b.date, g.date)::INTEGER AS minutes_stale
FROM grid g ASOF JOIN whole b ON g.symbol = b.symbol AND g.date >= b.date
