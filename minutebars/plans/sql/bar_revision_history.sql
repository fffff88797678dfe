SELECT load_seq, field_name, date, symbol, lag(new_value) OVER loads AS old_value, new_value
FROM (SELECT *, unnest(['close', 'high', 'low', 'open', 'volume']) AS field_name,
             unnest([close, high, low, open, volume]) AS new_value
      FROM (SELECT DISTINCT * FROM stored_bars))
WHERE date IS NOT NULL AND symbol IS NOT NULL
WINDOW loads AS (PARTITION BY date, symbol, field_name ORDER BY load_seq)
QUALIFY row_number() OVER loads > 1 AND old_value IS DISTINCT FROM new_value
