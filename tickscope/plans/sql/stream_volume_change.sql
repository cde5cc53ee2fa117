-- include: _features
, emitted AS (SELECT * FROM features WHERE event_timestamp <= (SELECT max(event_timestamp) FROM market)),
prev AS (
    SELECT symbol, window_start, event_timestamp, price, volume,
           lag(volume) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS prev_volume,
           lag(price) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS prev_price
    FROM emitted
), calc AS (
    SELECT *, CASE WHEN prev_volume IS NOT NULL AND volume IS NOT NULL AND prev_volume <> 0 THEN (volume - prev_volume) / prev_volume * 100 END AS vpct,
              CASE WHEN prev_price IS NOT NULL AND prev_price <> 0 AND NOT isnan(price) AND NOT isnan(prev_price) THEN price / prev_price - 1 END AS ratio
    FROM prev
)
SELECT symbol, window_start, event_timestamp, vpct AS volume_change_pct, coalesce(vpct > 200, false) AS is_volume_anomaly,
       ratio AS price_change_ratio, coalesce(abs(ratio) > 0.10, false) AS is_price_spike FROM calc
