WITH sightings AS (
  SELECT DISTINCT symbol, ts, polled_at, poll_id,
         [CASE WHEN NOT isnan(x) THEN x END FOR x IN [close, high, low, open, volume]] AS bar
  FROM answer_cells
  WHERE feed = 'watched' AND isfinite(close)
), judged AS (
  SELECT floor((epoch_us(polled_at) - epoch_us(ts)) / 60e6)::BIGINT AS age_minutes,
         row_number() OVER newest_first > 1 AS checked,
         bar IS DISTINCT FROM first(bar) OVER newest_first AS restated
  FROM sightings
  WINDOW newest_first AS (PARTITION BY symbol, ts ORDER BY polled_at DESC, poll_id DESC)
)
SELECT age_minutes, count(*) AS sighting_count, count(*) FILTER (checked) AS checked_count,
       count(*) FILTER (restated) AS restated_count,
       restated_count / nullif(checked_count, 0) AS restated_share
FROM judged
GROUP BY age_minutes
