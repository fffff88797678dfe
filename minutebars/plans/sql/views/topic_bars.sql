-- Per time and symbol, the valid message that is last in the log.
SELECT * FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY seq DESC) = 1
