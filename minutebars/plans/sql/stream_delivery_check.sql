SELECT poll_id, ts, e.symbol, count(seq) AS match_count, min(seq) AS first_seq
FROM (SELECT DISTINCT poll_id, polled_at, ts, date, symbol FROM answer_cells
      WHERE feed = 'universe' AND due AND symbol IS NOT NULL AND isfinite(close)
        AND polled_at >= TIMESTAMPTZ '2024-12-27 00:00:00+00') e
LEFT JOIN valid_messages m ON m.symbol = e.symbol AND m.date = e.date
  AND abs(epoch_us(sent_at) - epoch_us(polled_at)) <= 10 * 60000000
GROUP BY poll_id, ts, e.symbol
