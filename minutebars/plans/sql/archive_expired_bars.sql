WITH placed AS (
  SELECT date, symbol, volume,
         if(date < TIMESTAMP '2024-12-05'
              AND (symbol IS NULL OR date < max(date) OVER (PARTITION BY symbol)),
            'archive', 'facts') AS table_name
  FROM stored_bars
)
SELECT table_name, date::DATE AS trade_date, count(*) AS row_count,
       count(DISTINCT date) AS time_count, count(DISTINCT symbol) AS symbol_count,
       sum(volume) FILTER (isfinite(volume)) AS volume_sum
FROM placed
GROUP BY ALL
UNION ALL
SELECT 'calendar', date::DATE, count(DISTINCT date), count(DISTINCT date), NULL, NULL
FROM placed
WHERE table_name = 'facts' AND date IS NOT NULL
GROUP BY date::DATE
