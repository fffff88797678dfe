WITH RECURSIVE bars AS MATERIALIZED (
  SELECT symbol, trade_date, date, close,
         count(*) OVER channel = 20 AND close > max(high) OVER channel AS breaks_out,
         lead(date) OVER in_day AS next_date, lead(open) OVER in_day AS next_open
  FROM sound_bars
  WINDOW channel AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
         in_day AS (PARTITION BY symbol, trade_date ORDER BY date)
), exits AS (
  SELECT symbol, trade_date, s.date AS signal_date, s.next_date AS entry_date,
         coalesce(b.next_date, b.date) AS exit_date, s.next_open AS entry_price,
         coalesce(b.next_open, b.close) AS exit_price,
         if(b.next_date IS NULL, 'day_end', 'stop') AS exit_reason, b.date AS decided
  FROM bars s JOIN bars b USING (symbol, trade_date)
  WHERE s.breaks_out AND b.date > s.date
  QUALIFY b.next_date IS NULL
       OR b.close < 0.99 * max(b.close) OVER (PARTITION BY symbol, s.date ORDER BY b.date)
), possible AS MATERIALIZED (
  SELECT * FROM exits QUALIFY row_number() OVER (PARTITION BY symbol, signal_date ORDER BY decided) = 1
), taken AS (
  SELECT symbol, min(signal_date) AS signal_date FROM possible GROUP BY symbol, trade_date
  UNION ALL
  SELECT symbol, min(later.signal_date)
  FROM taken JOIN possible done USING (symbol, signal_date) JOIN possible later USING (symbol, trade_date)
  WHERE later.signal_date >= done.exit_date
  GROUP BY symbol, trade_date
)
SELECT symbol, entry_date, exit_date, entry_price, exit_price, exit_reason,
       exit_price / entry_price - 1 AS trade_return
FROM taken JOIN possible USING (symbol, signal_date)
