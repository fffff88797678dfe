SELECT symbol, date, close, high, low, open, volume, seq,
       count(*) OVER (PARTITION BY symbol) AS message_count
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, seq DESC) = 1
