-- include: _ticks
, first_arrival AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, last_updated ORDER BY record_id) AS r FROM timed WHERE last_updated IS NOT NULL
    ) WHERE r = 1
    UNION ALL
    SELECT *, 1 AS r FROM timed WHERE last_updated IS NULL
), kept AS (
    SELECT * FROM first_arrival WHERE event_timestamp IS NOT NULL
), win AS (
    SELECT m.*, (floor(epoch_us(m.event_timestamp) / 30000000) * 30000000 - k.k * 30000000)::BIGINT AS start_us
    FROM kept m CROSS JOIN (SELECT UNNEST([0, 1]) AS k) k
), features AS (
    SELECT symbol, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS event_timestamp,
           avg(price) AS price_mean, stddev_samp(price) AS price_stddev,
           last(price ORDER BY event_timestamp, record_id) AS price,
           last(volume ORDER BY event_timestamp, record_id) AS volume,
           0.0::DOUBLE AS volume_change_pct, count(*) AS tick_count
    FROM win GROUP BY symbol, start_us
)
SELECT * FROM features WHERE event_timestamp <= (SELECT max(event_timestamp) FROM kept)
