SELECT page_id, row_no, symbol, name FROM listed_symbols
