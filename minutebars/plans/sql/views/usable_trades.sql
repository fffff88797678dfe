-- Every usable tick once, with its minute and the exchange's wall clock.
SELECT *, timezone('Europe/Warsaw', ts) AS clock,
       timezone('UTC', date_trunc('minute', timezone('UTC', ts))) AS minute_start
FROM (SELECT DISTINCT * FROM trade_ticks)
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 AND shares > 0
