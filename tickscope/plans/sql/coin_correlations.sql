-- include: _valid
, closes AS (
    SELECT symbol, date_trunc('hour', event_timestamp) AS hour, last(price ORDER BY event_timestamp, record_id) AS close
    FROM valid GROUP BY ALL
), returns AS (
    SELECT c.symbol, c.hour, c.close / p.close - 1 AS r
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.hour = c.hour - INTERVAL 1 HOUR
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2
