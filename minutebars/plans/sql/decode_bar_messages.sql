SELECT seq, date, symbol, close, high, low, open, volume FROM decoded_messages
