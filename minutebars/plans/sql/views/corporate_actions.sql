-- One dividend or split per symbol and day, with the amount that was reported last.
SELECT symbol, date::DATE AS trade_date, action_type,
       first(amount ORDER BY polled_at DESC, amount DESC) AS amount,
       min(polled_at) AS first_seen_at, count(DISTINCT poll_id) AS poll_count
FROM (SELECT *, unnest(['dividend', 'split']) AS action_type,
             unnest([dividends, stock_splits]) AS amount
      FROM answer_cells)
WHERE feed = 'universe' AND symbol IS NOT NULL AND isfinite(amount) AND amount > 0
GROUP BY symbol, date::DATE, action_type
