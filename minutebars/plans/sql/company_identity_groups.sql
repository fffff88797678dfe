WITH RECURSIVE pairs AS (
  SELECT DISTINCT symbol, name FROM listed_symbols
), reached AS (
  SELECT symbol, symbol AS other FROM pairs
  UNION
  SELECT r.symbol, b.symbol
  FROM reached r JOIN pairs a ON a.symbol = r.other JOIN pairs b ON b.name = a.name
  WHERE a.name <> ''
)
SELECT symbol, min(other) AS group_symbol, count(DISTINCT other) AS group_size
FROM reached
GROUP BY symbol
