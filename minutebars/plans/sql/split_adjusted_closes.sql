SELECT symbol, trade_date, close, split_factor, close / split_factor AS adjusted_close,
       volume * split_factor AS adjusted_volume
FROM (SELECT *, (SELECT coalesce(product(amount), 1) FROM corporate_actions a
                 WHERE action_type = 'split' AND a.symbol = d.symbol
                   AND a.trade_date > d.trade_date) AS split_factor
      FROM daily_prices d)
