WITH RECURSIVE members AS (
  SELECT * FROM known_returns JOIN stock_info USING (symbol)
  WHERE industry IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY symbol) >= 15
), links AS MATERIALIZED (
  SELECT a.symbol, b.symbol AS other
  FROM members a JOIN members b USING (industry, trade_date)
  GROUP BY ALL
  HAVING count(*) >= 15 AND count(DISTINCT a.daily_return) > 1
     AND count(DISTINCT b.daily_return) > 1 AND corr(a.daily_return, b.daily_return) > 0.75
), reached AS (
  SELECT symbol, industry, symbol AS other FROM members
  UNION
  SELECT r.symbol, r.industry, l.other FROM reached r JOIN links l ON l.symbol = r.other
)
SELECT symbol, industry, min(other) AS group_symbol, count(DISTINCT other) AS group_size
FROM reached
GROUP BY symbol, industry
