-- include: _features
, m AS (
    SELECT symbol, window_start, event_timestamp,
        CASE WHEN price IS NOT NULL AND NOT isnan(price) AND price_mean IS NOT NULL AND NOT isnan(price_mean) AND price_mean <> 0
             THEN (price - price_mean) / price_mean * 100 END AS momentum
    FROM features
)
SELECT symbol, window_start, event_timestamp, momentum,
    CASE WHEN momentum IS NULL THEN NULL WHEN momentum > 1 THEN 'UP' WHEN momentum < -1 THEN 'DOWN' ELSE 'NEUTRAL' END AS signal,
    CASE WHEN momentum IS NULL THEN NULL WHEN abs(momentum) > 1 THEN least(75 + 2 * abs(momentum), 95) ELSE 55.0 END AS confidence
FROM m
