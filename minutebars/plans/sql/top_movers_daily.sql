SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY trade_date, daily_return > 0
                           ORDER BY abs(daily_return) DESC, symbol))::INTEGER AS rank_no,
       symbol, close, daily_return
FROM known_returns
WHERE daily_return <> 0
QUALIFY rank_no <= 10
