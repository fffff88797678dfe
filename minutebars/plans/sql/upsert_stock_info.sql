SELECT symbol, name, sector, industry, exchange, updated_at FROM company_records
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC NULLS LAST) = 1
