WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
  FROM sound_bars
), averages AS (
  SELECT symbol, date, n, close AS ema_fast, close AS ema_slow, 0::DOUBLE AS signal_line
  FROM numbered
  WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.date, b.n, ema_fast + 2 / 13 * (close - ema_fast) AS fast,
         ema_slow + 2 / 27 * (close - ema_slow) AS slow,
         signal_line + 2 / 10 * (fast - slow - signal_line)
  FROM averages a JOIN numbered b ON b.symbol = a.symbol AND b.n = a.n + 1
)
SELECT symbol, date, ema_fast, ema_slow, ema_fast - ema_slow AS macd, signal_line FROM averages
