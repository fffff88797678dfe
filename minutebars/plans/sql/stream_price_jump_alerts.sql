WITH advancing AS (
  SELECT * FROM valid_messages
  WHERE close > 0
  QUALIFY coalesce(date > max(date) OVER (
    PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT seq, symbol, date, close, lag(date) OVER in_log AS previous_date,
       lag(close) OVER in_log AS previous_close
FROM advancing
WINDOW in_log AS (PARTITION BY symbol ORDER BY seq)
QUALIFY close > 1.02 * previous_close OR close < 0.98 * previous_close
