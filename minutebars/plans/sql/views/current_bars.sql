-- Per time and symbol, the stored row that was loaded last.
SELECT * FROM stored_bars
WHERE date IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY load_seq DESC) = 1
