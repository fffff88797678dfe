WITH tables (table_name, names, types, key_length, row_count) AS (VALUES
  ('stock_data_fact', ['date', 'symbol', 'close', 'high', 'low', 'open', 'volume'],
   ['timestamp_ntz', 'string'] || repeat(['double'], 5), 2, 0),
  ('date_dim', ['datetime', 'date', 'year', 'month', 'day', 'quarter', 'week', 'weekday', 'hour',
                'minute', 'second'], ['timestamp_ntz', 'date'] || repeat(['int'], 9), 1, 0),
  ('stock_info_dim', ['symbol', 'name', 'sector', 'industry', 'exchange'], repeat(['string'], 5), 1,
   (SELECT count(*) FROM stock_info)),
  ('exchange_info_dim', ['exchange', 'country', 'currency'], repeat(['string'], 3), 1,
   (SELECT count(*) FROM exchange_info))
)
SELECT table_name, names[place] AS column_name, place AS column_position, types[place] AS data_type,
       CASE WHEN place <= key_length THEN place END AS key_position, row_count
FROM (SELECT *, generate_subscripts(names, 1)::INTEGER AS place FROM tables)
