SELECT date, symbol,
       sent[1] AS close, sent[2] AS high, sent[3] AS low, sent[4] AS open, sent[5] AS volume
FROM answer_cells
  ANTI JOIN stored_bars USING (date, symbol)
  ANTI JOIN valid_messages USING (date, symbol)
WHERE feed = 'universe' AND sent[1] IS NOT NULL AND symbol IN (SELECT symbol FROM tracked_symbols)
  AND epoch_us(polled_at) - epoch_us(ts) >= 16 * 60000000
QUALIFY row_number() OVER (
  PARTITION BY date, symbol ORDER BY polled_at DESC, poll_id DESC, ts DESC, cell_no DESC) = 1
