WITH newest AS (
  SELECT * FROM listed_symbols
  QUALIFY rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), listed AS (
  SELECT symbol, min(nullif(name, '')) AS name FROM newest GROUP BY symbol
)
SELECT symbol, coalesce(l.name, s.name) AS name, sector, industry, exchange,
       CASE WHEN s.symbol IS NULL THEN 'inserted'
            WHEN l.name IS NOT NULL AND l.name IS DISTINCT FROM s.name THEN 'renamed'
            ELSE 'kept' END AS merge_action
FROM stock_info s FULL JOIN listed l USING (symbol)
