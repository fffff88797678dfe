SELECT epoch_ms(date) AS date_ms, symbol,
       sent[1] AS close, sent[2] AS high, sent[3] AS low, sent[4] AS open, sent[5] AS volume
FROM answer_cells
WHERE feed = 'watched' AND due
