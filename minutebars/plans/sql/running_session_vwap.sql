SELECT tick_id, symbol, clock::DATE AS trade_date,
       (sum(shares) OVER so_far)::BIGINT AS running_shares,
       max(price) OVER so_far AS running_high, min(price) OVER so_far AS running_low,
       sum(price * shares) OVER so_far / sum(shares) OVER so_far AS running_vwap
FROM usable_trades
WINDOW so_far AS (PARTITION BY symbol, clock::DATE ORDER BY ts, tick_id)
