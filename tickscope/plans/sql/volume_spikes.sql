-- include: _features
, prev AS (
    SELECT *, lag(volume) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS prev_volume FROM flagged
), pct AS (
    SELECT *, CASE WHEN prev_volume IS NOT NULL AND volume IS NOT NULL AND prev_volume <> 0
                   THEN (volume - prev_volume) / prev_volume * 100 END AS vpct FROM prev
)
SELECT symbol, window_start, event_timestamp, vpct AS volume_change_pct, is_price_anomaly,
       coalesce(vpct > 200, false) AS is_volume_anomaly,
       is_price_anomaly OR coalesce(vpct > 200, false) AS is_anomaly, anomaly_score
FROM pct
