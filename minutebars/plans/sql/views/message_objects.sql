-- Every message with its payload as JSON, which is null unless it is one UTF-8 object.
SELECT seq, sent_at, value,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
FROM (SELECT *, try(decode(value)) AS body FROM bar_messages)
