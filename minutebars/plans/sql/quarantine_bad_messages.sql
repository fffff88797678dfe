SELECT seq, sent_at, reject_reason, octet_length(value)::INTEGER AS payload_bytes
FROM decoded_messages
WHERE reject_reason IS NOT NULL
