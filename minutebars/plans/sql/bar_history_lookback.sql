SELECT symbol, minute_start AS bar_start, first(price ORDER BY ts, tick_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
       sum(shares)::DOUBLE AS volume
FROM usable_trades SEMI JOIN tracked_symbols USING (symbol)
WHERE clock::DATE = DATE '2025-01-15'
  AND greatest(ts, received_at) < TIMESTAMPTZ '2025-01-15 15:00:00+00'
GROUP BY symbol, minute_start
