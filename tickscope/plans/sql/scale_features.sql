-- include: _features
, trend AS (
    SELECT symbol, event_timestamp,
        CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
        CASE WHEN price_mean IS NULL OR isnan(price_mean) THEN 0.0 ELSE price_mean END AS ma_1min,
        CASE WHEN price_stddev IS NULL OR isnan(price_stddev) THEN 0.0 ELSE price_stddev END AS volatility_1min,
        CASE WHEN volume_change_pct IS NULL OR isnan(volume_change_pct) THEN 0.0 ELSE volume_change_pct END AS volume_change_pct,
        CAST(coalesce(price > price_mean AND NOT isnan(price) AND NOT isnan(price_mean), false) AS INTEGER) AS label
    FROM features
)
, s AS (SELECT stddev_samp(price) AS sp, stddev_samp(ma_1min) AS sm, stddev_samp(volatility_1min) AS sv, stddev_samp(volume_change_pct) AS sc FROM trend)
SELECT symbol, event_timestamp, [
    CASE WHEN sp > 0 THEN price / sp ELSE 0.0 END, CASE WHEN sm > 0 THEN ma_1min / sm ELSE 0.0 END,
    CASE WHEN sv > 0 THEN volatility_1min / sv ELSE 0.0 END, CASE WHEN sc > 0 THEN volume_change_pct / sc ELSE 0.0 END]::DOUBLE[] AS scaled, label
FROM trend, s
