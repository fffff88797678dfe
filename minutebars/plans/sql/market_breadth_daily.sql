WITH compared AS (
  SELECT *, last(close) OVER earlier AS previous, max(close) OVER earlier AS highest,
         min(close) OVER earlier AS lowest
  FROM daily_prices
  WINDOW earlier AS (
    PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), days AS (
  SELECT trade_date, count(*) FILTER (close > previous) AS advancers,
         count(*) FILTER (close < previous) AS decliners,
         count(*) FILTER (close = previous) AS unchanged,
         count(*) FILTER (close > highest) AS new_highs, count(*) FILTER (close < lowest) AS new_lows
  FROM compared
  GROUP BY trade_date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM days
