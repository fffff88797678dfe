SELECT t AS datetime, t::DATE AS date, year(t)::INTEGER AS year, month(t)::INTEGER AS month,
       day(t)::INTEGER AS day, quarter(t)::INTEGER AS quarter, week(t)::INTEGER AS week,
       (dayofweek(t) + 1)::INTEGER AS weekday, hour(t)::INTEGER AS hour,
       minute(t)::INTEGER AS minute, second(t)::INTEGER AS second
FROM (SELECT DISTINCT date AS t FROM stored_bars)
WHERE t IS NOT NULL
