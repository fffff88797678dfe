-- Every message with each field read by itself, and the reason to reject it, if any.
WITH fields AS (
  SELECT *,
         CASE WHEN json_type(object, 'Date') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
               AND regexp_full_match(object ->> 'Date', '[0-9]+')
              THEN try_cast(object ->> 'Date' AS BIGINT) END AS millis,
         CASE WHEN json_type(object, 'Symbol') = 'VARCHAR' THEN object ->> 'Symbol' END AS symbol,
         json_extract(object, ['Close', 'High', 'Low', 'Open', 'Volume']) AS given
  FROM message_objects
), typed AS (
  SELECT *,
         CASE WHEN millis < 253402300800000 THEN epoch_ms(millis // 1000 * 1000) END AS date,
         [CASE WHEN json_type(x) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN x::DOUBLE END
          FOR x IN given] AS numbers,
         [x FOR x IN given IF json_type(x) NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')] AS wrong
  FROM fields
)
SELECT seq, sent_at, value, date, symbol, numbers[1] AS close, numbers[2] AS high,
       numbers[3] AS low, numbers[4] AS open, numbers[5] AS volume,
       CASE WHEN object IS NULL OR len(wrong) > 0 THEN 'malformed'
            WHEN date IS NULL THEN 'bad_date'
            WHEN symbol IS NULL THEN 'missing_symbol' END AS reject_reason
FROM typed
