SELECT date, symbol, close, high, low, open, volume, version_count, row_count
FROM current_bars
JOIN (SELECT date, symbol, count(DISTINCT load_seq) AS version_count, count(*) AS row_count
      FROM stored_bars
      GROUP BY date, symbol) USING (date, symbol)
