-- include: _features
, rows AS (
    SELECT symbol, event_timestamp, price FROM features WHERE price IS NOT NULL AND NOT isnan(price)
), framed AS (
    SELECT symbol, event_timestamp, price,
        min(price) OVER (PARTITION BY symbol ORDER BY event_timestamp RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS low_before,
        min(price) OVER (PARTITION BY symbol ORDER BY event_timestamp RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 15 MINUTE FOLLOWING) AS low_after,
        max(price) OVER (PARTITION BY symbol ORDER BY event_timestamp RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 15 MINUTE FOLLOWING) AS high
    FROM rows
)
SELECT symbol, event_timestamp, price AS peak_price, low_before, low_after,
       CASE WHEN low_before <> 0 THEN (price - low_before) / abs(low_before) * 100 END AS rise_pct,
       CASE WHEN price <> 0 THEN (price - low_after) / abs(price) * 100 END AS fall_pct
FROM framed
WHERE high <= price AND price - low_before > abs(low_before) * 0.1 AND price - low_after > abs(price) * 0.1
