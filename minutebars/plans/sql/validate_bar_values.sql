SELECT * FROM (
  SELECT date, symbol, unnest([
    CASE WHEN len(prices) < 4 OR volume IS NULL OR NOT isfinite(volume) THEN 'missing_value' END,
    CASE WHEN list_min(prices) <= 0 THEN 'nonpositive_price' END,
    CASE WHEN len(prices) = 4 AND (least(open, close) < low OR greatest(open, close) > high)
         THEN 'outside_range' END,
    CASE WHEN isfinite(volume) AND volume < 0 THEN 'negative_volume' END,
    CASE WHEN date <> date_trunc('minute', date) THEN 'off_minute' END,
    CASE WHEN date::TIME < TIME '09:00' OR date::TIME >= TIME '17:01' THEN 'outside_session' END
  ]) AS rule_name
  FROM (SELECT *, [x FOR x IN [open, high, low, close] IF isfinite(x)] AS prices FROM current_bars))
WHERE rule_name IS NOT NULL
