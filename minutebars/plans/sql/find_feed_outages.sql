WITH live AS (
  SELECT DISTINCT date_trunc('minute', date) AS slot FROM stored_bars
  WHERE symbol IS NOT NULL AND hour(date) BETWEEN 9 AND 16
), quiet AS (
  SELECT unnest(range(day + INTERVAL 9 HOUR, day + INTERVAL 17 HOUR, INTERVAL 1 MINUTE)) AS slot
  FROM (SELECT DISTINCT slot::DATE AS day FROM live)
  EXCEPT SELECT slot FROM live
)
SELECT min(slot) AS outage_start, max(slot) AS outage_end, count(*)::INTEGER AS outage_minutes
FROM (SELECT slot, slot - to_minutes(row_number() OVER (ORDER BY slot)) AS run FROM quiet)
GROUP BY run, slot::DATE
HAVING count(*) >= 5
