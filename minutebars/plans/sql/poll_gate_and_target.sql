SELECT poll_id, polled_at,
       strftime(timezone('Europe/Warsaw', polled_at), '%H:%M') BETWEEN '09:15' AND '17:15' AS gate_open,
       target_ts, timezone('Europe/Warsaw', target_ts) AS target_date,
       count(DISTINCT ts) AS minute_count, bool_or(ts = target_ts) AS has_target
FROM (SELECT *, timezone('UTC', date_trunc('minute', timezone('UTC', polled_at)) - INTERVAL 16 MINUTE)
                  AS target_ts
      FROM universe_polls)
GROUP BY poll_id, polled_at, target_ts
