-- include: _valid
, once AS (
    SELECT symbol, event_timestamp, arg_min(price, record_id) AS price FROM valid GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER past AS tick_count, avg(price) OVER past AS price_mean,
           CASE WHEN min(price) OVER past < max(price) OVER past THEN stddev_samp(price) OVER past END AS price_stddev
    FROM once
    WINDOW past AS (PARTITION BY symbol ORDER BY event_timestamp
                    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT *, (price - price_mean) / price_stddev AS price_zscore, abs((price - price_mean) / price_stddev) AS anomaly_score
FROM compared WHERE tick_count >= 10 AND abs((price - price_mean) / price_stddev) > 3
