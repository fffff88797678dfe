SELECT symbol, date::DATE AS trade_date, arg_min(open, date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, date) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM topic_bars
WHERE isfinite(high) AND isfinite(volume) AND low > 0 AND volume >= 0
  AND open BETWEEN low AND high AND close BETWEEN low AND high
GROUP BY symbol, date::DATE
