-- include: _features
, anomaly AS (
    SELECT symbol, event_timestamp,
        CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
        CASE WHEN volume IS NULL OR isnan(volume) THEN 0.0 ELSE volume END AS volume,
        CASE WHEN price_mean IS NULL OR isnan(price_mean) THEN 0.0 ELSE price_mean END AS ma_1min,
        CASE WHEN price_stddev IS NULL OR isnan(price_stddev) THEN 0.0 ELSE price_stddev END AS volatility_1min,
        CASE WHEN volume_change_pct IS NULL OR isnan(volume_change_pct) THEN 0.0 ELSE volume_change_pct END AS volume_change_pct,
        CAST(is_anomaly AS INTEGER) AS label
    FROM flagged
)
SELECT * FROM anomaly
