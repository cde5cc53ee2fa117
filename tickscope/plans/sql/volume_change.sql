-- include: _features
, prev AS (
    SELECT symbol, window_start, event_timestamp, volume,
           lag(volume) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS prev_volume FROM features
)
SELECT *, CASE WHEN prev_volume IS NOT NULL AND volume IS NOT NULL AND prev_volume <> 0
               THEN (volume - prev_volume) / prev_volume * 100 END AS volume_change_pct FROM prev
