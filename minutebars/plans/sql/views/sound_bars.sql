-- The current bars whose numbers a real minute of trading could produce.
SELECT *, date::DATE AS trade_date FROM current_bars
WHERE isfinite(close) AND isfinite(high) AND isfinite(low) AND isfinite(open) AND isfinite(volume)
  AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high AND volume >= 0
