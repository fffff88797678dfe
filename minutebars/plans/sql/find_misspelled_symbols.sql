WITH bars AS (
  SELECT date, symbol, upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS tracked_symbol
  FROM current_bars
)
SELECT stray.symbol, stray.tracked_symbol, count(*) AS bar_count,
       count(*) - count(proper.date) AS recoverable_bars,
       min(stray.date) AS first_bar, max(stray.date) AS last_bar
FROM bars AS stray
LEFT JOIN bars AS proper ON proper.date = stray.date AND proper.symbol = stray.tracked_symbol
WHERE stray.tracked_symbol IN (FROM tracked_symbols) AND stray.symbol NOT IN (FROM tracked_symbols)
GROUP BY stray.symbol, stray.tracked_symbol
