SELECT sink, date AS datetime, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       sum(close) AS close_sum, sum(volume) AS volume_sum
FROM (SELECT 'fact_append' AS sink, * FROM valid_messages
      UNION ALL
      SELECT 'fact_upsert', * FROM topic_bars)
GROUP BY sink, date
UNION ALL
SELECT unnest(['calendar_append', 'calendar_upsert']), date, 1, NULL, NULL, NULL
FROM (SELECT DISTINCT date FROM valid_messages)
