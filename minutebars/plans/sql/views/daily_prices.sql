-- The sound bars summed up per symbol and day.
SELECT symbol, trade_date, arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, sum(volume) AS volume, count(*) AS bar_count,
       sum(close * volume) AS turnover
FROM sound_bars
GROUP BY symbol, trade_date
