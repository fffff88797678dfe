-- The bar of every message that is accepted.
SELECT * EXCLUDE (value, reject_reason) FROM decoded_messages WHERE reject_reason IS NULL
