WITH bodies AS (
  SELECT seq, CASE WHEN json_valid(text) THEN text END::JSON AS body
  FROM (SELECT seq, try(decode(value)) AS text FROM decoded_messages WHERE reject_reason IS NOT NULL)
), objects AS (
  SELECT seq, json_array_length(body) = 1 AND json_type(body, '$[0]') = 'OBJECT' AS unwrapped,
         CASE WHEN unwrapped THEN body -> '$[0]' WHEN json_type(body) = 'OBJECT' THEN body END AS object,
         ['Date', 'Symbol', 'Close', 'High', 'Low', 'Open', 'Volume'] AS names
  FROM bodies
), fields AS (
  SELECT seq, unwrapped,
         len([n FOR n IN names IF NOT json_exists(object, n) AND json_exists(object, lower(n))]) > 0 AS renamed,
         [json_extract(object, if(json_exists(object, n), n, lower(n))) FOR n IN names] AS given
  FROM objects
), texts AS (
  SELECT *, given[1] ->> '$' AS stamp,
         regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?') AS spelled,
         [x ->> '$' FOR x IN given[3:] IF json_type(x) NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')] AS odd
  FROM fields
), bars AS (
  SELECT *,
         CASE WHEN spelled THEN try_cast(stamp[:19] AS TIMESTAMP)
              WHEN regexp_full_match(stamp, '[0-9]+') AND try_cast(stamp AS BIGINT) < 253402300800000
              THEN epoch_ms(stamp::BIGINT // 1000 * 1000) END AS date,
         [try_cast(x ->> '$' AS DOUBLE) FOR x IN given[3:]] AS numbers
  FROM texts
  WHERE year(date) >= 1970 AND json_type(given[2]) = 'VARCHAR'
    AND len([x FOR x IN odd IF NOT regexp_full_match(x, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')]) = 0
)
SELECT seq, date IS NOT NULL AS recovered,
       CASE WHEN recovered THEN list_where(['unwrap', 'rename', 'unquote', 'iso_date'],
                                           [unwrapped, renamed, len(odd) > 0, spelled]) END AS repairs,
       date, given[2] ->> '$' AS symbol, numbers[1] AS close, numbers[2] AS high, numbers[3] AS low,
       numbers[4] AS open, numbers[5] AS volume
FROM bodies LEFT JOIN bars USING (seq)
