WITH entries AS (
  SELECT page_id, symbol, min(name) AS name FROM listed_symbols GROUP BY ALL
), successions AS (
  SELECT page_id, fetched_at,
         lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS earlier
  FROM (SELECT DISTINCT page_id, url, fetched_at FROM listed_symbols)
  QUALIFY earlier IS NOT NULL
), before AS (
  SELECT s.page_id, symbol, fetched_at, name AS old_name
  FROM successions s JOIN entries e ON e.page_id = s.earlier
), after AS (
  SELECT page_id, symbol, fetched_at, name AS new_name FROM successions JOIN entries USING (page_id)
)
SELECT page_id, symbol, fetched_at,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
            ELSE 'renamed' END AS change_type,
       old_name, new_name
FROM before FULL JOIN after USING (page_id, symbol, fetched_at)
WHERE old_name IS DISTINCT FROM new_name
