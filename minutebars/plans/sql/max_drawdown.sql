WITH peaks AS (
  SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak
  FROM sound_bars
), worst AS (
  SELECT *, 1 - close / peak AS depth FROM peaks
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, date) = 1
)
SELECT symbol, depth AS max_drawdown,
       min(b.date) FILTER (depth > 0 AND b.close = w.peak) AS peak_date,
       min(w.date) FILTER (depth > 0) AS trough_date,
       min(b.date) FILTER (depth > 0 AND b.date > w.date AND b.close >= w.peak) AS recovery_date
FROM worst w JOIN peaks b USING (symbol)
GROUP BY symbol, depth
