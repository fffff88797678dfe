SELECT seq, date, symbol, close, high, low, open, volume,
       (row_number() OVER (PARTITION BY date, symbol ORDER BY seq))::INTEGER AS version_no
FROM (SELECT *, [close, high, low, open, volume] AS numbers FROM valid_messages
      QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER (PARTITION BY date, symbol ORDER BY seq))
