WITH held AS (
  SELECT symbol, count(*) AS bars, count(DISTINCT date::DATE) AS days, min(date) AS first_bar,
         max(date) AS last_bar
  FROM current_bars
  GROUP BY symbol
), market_days AS (
  SELECT DISTINCT date::DATE AS day FROM current_bars
)
SELECT symbol,
       CASE WHEN t.symbol IS NULL THEN 'untracked' WHEN bars IS NULL THEN 'silent'
            ELSE 'covered' END AS status,
       coalesce(bars, 0) AS bar_count, coalesce(days, 0) AS day_count, first_bar, last_bar,
       CASE WHEN bars > 0 THEN (SELECT count(*) FROM market_days WHERE day > last_bar::DATE) END
         AS stale_days
FROM held FULL JOIN (SELECT DISTINCT symbol FROM tracked_symbols) t USING (symbol)
