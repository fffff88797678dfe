WITH openings AS (
  SELECT * FROM (SELECT *, to_json([name, sector, industry, exchange]) AS record FROM company_records)
  QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY symbol ORDER BY updated_at NULLS FIRST)
)
SELECT symbol, (row_number() OVER in_time)::INTEGER AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER in_time AS valid_to, name, sector, industry, exchange
FROM openings
WINDOW in_time AS (PARTITION BY symbol ORDER BY updated_at NULLS FIRST)
