SELECT date::DATE AS trade_date, symbol,
       count(*) FILTER (sent IS NOT DISTINCT FROM held) AS matching,
       count(*) FILTER (sent IS DISTINCT FROM held AND sent IS NOT NULL AND held IS NOT NULL)
         AS differing,
       count(*) FILTER (held IS NULL) AS topic_only,
       count(*) FILTER (sent IS NULL) AS warehouse_only
FROM (SELECT * FROM paired_bars
      WINDOW whole_day AS (PARTITION BY date::DATE)
      QUALIFY count(sent) OVER whole_day > 0 AND count(held) OVER whole_day > 0)
GROUP BY ALL
