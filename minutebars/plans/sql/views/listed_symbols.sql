-- The symbol and name of every listing row that has a ticker.
SELECT page_id, url, fetched_at, row_no, stripped[3] || '.WA' AS symbol, stripped[1] AS name
FROM (SELECT *, [regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR cell IN cells] AS stripped
      FROM listing_cells)
WHERE stripped[3] <> ''
