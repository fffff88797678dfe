SELECT date, symbol, close, high, low, open, volume FROM valid_messages
