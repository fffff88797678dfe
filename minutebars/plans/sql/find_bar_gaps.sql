SELECT symbol, slot + INTERVAL 1 MINUTE AS gap_start,
       lead(slot) OVER in_day - INTERVAL 1 MINUTE AS gap_end,
       (date_diff('minute', slot, lead(slot) OVER in_day) - 1)::INTEGER AS missing_minutes
FROM (SELECT DISTINCT symbol, date_trunc('minute', date) AS slot FROM stored_bars)
WHERE symbol IS NOT NULL
WINDOW in_day AS (PARTITION BY symbol, slot::DATE ORDER BY slot)
QUALIFY missing_minutes > 0
