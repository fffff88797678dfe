SELECT 'fact_to_stock' AS link, symbol AS missing_key, count(*) AS row_count, count(*) AS fact_rows
FROM stored_bars ANTI JOIN stock_info USING (symbol)
GROUP BY symbol
UNION ALL
SELECT 'stock_to_exchange', exchange, count(DISTINCT symbol), count(load_seq)
FROM stock_info ANTI JOIN exchange_info USING (exchange) LEFT JOIN stored_bars USING (symbol)
GROUP BY exchange
