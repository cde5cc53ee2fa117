-- include: _features
, z AS (
    SELECT symbol, window_start, event_timestamp,
        CASE WHEN price IS NOT NULL AND NOT isnan(price) AND price_mean IS NOT NULL AND NOT isnan(price_mean)
              AND price_stddev IS NOT NULL AND NOT isnan(price_stddev) AND price_stddev > 0
             THEN (price - price_mean) / price_stddev ELSE 0.0 END AS z
    FROM features
)
SELECT *, CASE WHEN abs(z) > 5 THEN 'CRITICAL' WHEN abs(z) > 3 THEN 'WARNING' ELSE 'NORMAL' END AS band FROM z
