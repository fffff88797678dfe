WITH dated AS (
  SELECT *, count(*) OVER (PARTITION BY sent_date) AS day_count
  FROM (SELECT *, timezone('UTC', sent_at)::DATE AS sent_date FROM message_objects)
), fields AS (
  SELECT sent_date, day_count, seq, unnest(json_keys(object)) AS field_name,
         json_type(unnest(json_extract(object, '$.*'))) AS kind
  FROM dated
  UNION ALL
  SELECT sent_date, day_count, seq, NULL, 'UNREADABLE' FROM dated WHERE object IS NULL
)
SELECT sent_date, field_name,
       CASE WHEN kind IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS message_count, min(seq) AS first_seq, count(*) / min(day_count) AS share
FROM fields
GROUP BY ALL
