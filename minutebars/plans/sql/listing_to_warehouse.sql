SELECT date, symbol,
       sent[1] AS close, sent[2] AS high, sent[3] AS low, sent[4] AS open, sent[5] AS volume
FROM answer_cells
WHERE feed = 'universe' AND due AND symbol IN (SELECT symbol FROM listed_symbols)
QUALIFY row_number() OVER (
  PARTITION BY date, symbol ORDER BY polled_at DESC, poll_id DESC, cell_no DESC) = 1
