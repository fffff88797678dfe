SELECT date, symbol,
       kept[1] AS close, kept[2] AS high, kept[3] AS low, kept[4] AS open, kept[5] AS volume,
       CASE WHEN held IS NULL THEN 'inserted' WHEN sent IS NULL THEN 'untouched'
            WHEN sent IS NOT DISTINCT FROM held THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM (SELECT *, coalesce(sent, held) AS kept FROM paired_bars)
