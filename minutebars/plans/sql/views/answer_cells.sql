-- Every cell of both feeds of answers that holds a number, and whether its row is due.
WITH watched AS (
  SELECT poll_id, polled_at, ts,
         unnest(['QOVX', 'ZULQ', 'VEXQ', 'JARQ', 'XOBL', 'QIMZ', 'WUXO', 'YQEL', 'KZOV', 'UXQA',
                 'FYZQ', 'OQJU', 'NQYX']) || '.WA' AS symbol,
         unnest([qovx, zulq, vexq, jarq, xobl, qimz, wuxo, yqel, kzov, uxqa, fyzq, oqju, nqyx]) AS cell
  FROM watchlist_polls
), flat AS (
  SELECT 'universe' AS feed, poll_id, polled_at, ts, cell_no, cell.*
  FROM (SELECT *, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell FROM universe_polls)
  UNION ALL BY NAME
  SELECT 'watched' AS feed, poll_id, polled_at, ts, symbol, cell.* FROM watched
)
SELECT *, timezone('Europe/Warsaw', ts) AS date,
       strftime(timezone('Europe/Warsaw', polled_at), '%H:%M') BETWEEN '09:15' AND '17:15'
         AND timezone('UTC', ts)
           = date_trunc('minute', timezone('UTC', polled_at)) - INTERVAL 16 MINUTE AS due,
       [CASE WHEN isfinite(x) THEN round(x, 10) END FOR x IN [close, high, low, open, volume]] AS sent
FROM flat
WHERE len([x FOR x IN [close, high, low, open, volume, dividends, stock_splits] IF NOT isnan(x)]) > 0
