-- include: _valid
, numbered AS (
-- include: _alerts
    SELECT row_number() OVER () AS n, * FROM alerts
), before AS (
    SELECT n, last(v.price ORDER BY v.event_timestamp, v.record_id) AS price
    FROM numbered a JOIN valid v ON v.symbol = a.symbol AND v.event_timestamp < a.event_timestamp GROUP BY n
), after AS (
    SELECT n, last(v.price ORDER BY v.event_timestamp, v.record_id) AS price
    FROM numbered a JOIN valid v ON v.symbol = a.symbol AND v.event_timestamp >= a.event_timestamp
        AND v.event_timestamp < a.event_timestamp + INTERVAL 1 HOUR GROUP BY n
)
SELECT a.record_id, a.symbol, a.event_timestamp, a.anomaly_score, b.price AS price_before, f.price AS price_after,
       (f.price - b.price) / b.price * 100 AS change_pct
FROM numbered a LEFT JOIN before b USING (n) LEFT JOIN after f USING (n)
