SELECT clock::DATE AS trade_date, sector, exchange, count(*) AS tick_count,
       count(DISTINCT t.symbol) AS symbol_count, sum(price * shares) AS turnover
FROM usable_trades t
ASOF LEFT JOIN company_records r
  ON t.symbol = r.symbol AND t.ts >= coalesce(r.updated_at, TIMESTAMPTZ '-infinity')
GROUP BY ALL
