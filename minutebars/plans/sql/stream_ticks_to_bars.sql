SELECT symbol, minute_start AS bar_start, first(price ORDER BY ts, tick_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
       sum(shares)::DOUBLE AS volume, count(*) AS tick_count
FROM usable_trades
WHERE epoch_us(received_at) - epoch_us(minute_start) < 16 * 60000000
GROUP BY symbol, minute_start
