SELECT poll_id, date, symbol, nullif(close, 'NaN') AS close, nullif(high, 'NaN') AS high,
       nullif(low, 'NaN') AS low, nullif(open, 'NaN') AS open, nullif(volume, 'NaN') AS volume
FROM answer_cells
WHERE feed = 'watched'
