SELECT load_seq, epoch_ms(date_trunc('millisecond', date)) AS date_ms, symbol,
       sent[1] AS close, sent[2] AS high, sent[3] AS low, sent[4] AS open, sent[5] AS volume
FROM (SELECT *, [CASE WHEN isfinite(x) THEN round(x, 10) END
                 FOR x IN [close, high, low, open, volume]] AS sent
      FROM current_bars)
