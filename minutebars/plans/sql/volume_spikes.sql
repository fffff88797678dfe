SELECT *, volume / median_volume AS spike_ratio
FROM (SELECT symbol, date, volume, count(*) OVER last_hour AS history_count,
             median(volume) OVER last_hour AS median_volume
      FROM sound_bars
      WINDOW last_hour AS (PARTITION BY symbol ORDER BY epoch_us(date)
                           RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING))
WHERE history_count >= 5 AND median_volume > 0 AND volume > 5 * median_volume
