-- include: _ticks
, win AS (
    SELECT m.*, (floor(epoch_us(m.event_timestamp) / 30000000) * 30000000 - k.k * 30000000)::BIGINT AS start_us
    FROM market m CROSS JOIN (SELECT UNNEST([0, 1]) AS k) k
), features AS (
    SELECT symbol, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS event_timestamp,
           avg(price) AS price_mean, stddev_samp(price) AS price_stddev,
           last(price ORDER BY event_timestamp, record_id) AS price,
           last(volume ORDER BY event_timestamp, record_id) AS volume,
           0.0::DOUBLE AS volume_change_pct, count(*) AS tick_count
    FROM win GROUP BY symbol, start_us
), zscored AS (
    SELECT symbol, window_start, event_timestamp, price_mean,
           CASE WHEN price_stddev IS NULL OR isnan(price_stddev) THEN 0.0 ELSE price_stddev END AS price_stddev,
           price, volume, volume_change_pct, tick_count
    FROM features
), scored AS (
    SELECT *, CASE WHEN price_stddev = 0 THEN 0.0 ELSE (price - price_mean) / price_stddev END AS price_zscore FROM zscored
), flagged AS (
    SELECT *, abs(price_zscore) > 3.0 AS is_price_anomaly, false AS is_volume_anomaly,
           abs(price_zscore) > 3.0 AS is_anomaly,
           CASE WHEN abs(price_zscore) > 3.0 THEN abs(price_zscore) ELSE 0.0 END AS anomaly_score
    FROM scored
)
