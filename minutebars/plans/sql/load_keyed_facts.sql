SELECT date, symbol, close, high, low, open, volume, NULL::BIGINT AS source_no, seq FROM topic_bars
