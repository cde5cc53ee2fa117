-- include: _features
, horizons AS (
    SELECT f.symbol, f.window_start, f.event_timestamp,
        avg(m.price) FILTER (WHERE m.event_timestamp >= f.event_timestamp - INTERVAL 1 MINUTE) AS ma_1min,
        avg(m.price) FILTER (WHERE m.event_timestamp >= f.event_timestamp - INTERVAL 5 MINUTE) AS ma_5min,
        avg(m.price) AS ma_15min,
        stddev_samp(m.price) FILTER (WHERE m.event_timestamp >= f.event_timestamp - INTERVAL 1 MINUTE) AS volatility_1min
    FROM features f JOIN market m
      ON m.symbol = f.symbol AND m.event_timestamp >= f.event_timestamp - INTERVAL 15 MINUTE AND m.event_timestamp < f.event_timestamp
    GROUP BY f.symbol, f.window_start, f.event_timestamp
)
SELECT * FROM horizons
