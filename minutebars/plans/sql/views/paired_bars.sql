-- Every key of the topic or the warehouse, with the five numbers that each side has for it.
SELECT date, symbol, sent, held
FROM (SELECT date, symbol, [close, high, low, open, volume] AS sent FROM topic_bars)
FULL JOIN (SELECT date, symbol, [close, high, low, open, volume] AS held FROM current_bars)
  USING (date, symbol)
