SELECT tick_id, t.symbol, b.date AS bar_date, b.close AS bar_close, price / b.close AS price_ratio
FROM usable_trades t
ASOF LEFT JOIN sound_bars b ON t.symbol = b.symbol AND t.clock - INTERVAL 1 MINUTE >= b.date
