WITH polls AS (
  SELECT DISTINCT poll_id, polled_at, date_trunc('minute', timezone('Europe/Warsaw', polled_at)) AS slot
  FROM watchlist_polls
), slots AS (
  SELECT unnest(range(min(slot)::DATE::TIMESTAMP, (max(slot)::DATE + 1)::TIMESTAMP, INTERVAL 1 MINUTE))
           AS slot
  FROM polls
), counted AS (
  SELECT slot, slot::DATE AS poll_date, count(poll_id) AS polls,
         slot::TIME BETWEEN TIME '09:15' AND TIME '17:15' AS expected
  FROM slots LEFT JOIN polls USING (slot)
  GROUP BY slot
), runs AS (
  SELECT *, sum(polls) OVER (PARTITION BY poll_date ORDER BY slot) AS run FROM counted
), measured AS (
  SELECT *, count_if(expected AND polls = 0) OVER (PARTITION BY poll_date, run) AS missed FROM runs
)
SELECT poll_date, (sum(polls) FILTER (expected))::BIGINT AS polls_inside,
       (sum(polls) FILTER (NOT expected))::BIGINT AS polls_outside,
       count_if(expected AND polls = 0)::INTEGER AS missed_minutes,
       count_if(expected AND polls > 1)::INTEGER AS repeated_minutes,
       max(missed)::INTEGER AS longest_miss
FROM measured
GROUP BY poll_date
