-- include: _ticks
, seen AS (
    SELECT record_id, symbol, event_timestamp, epoch_us(event_timestamp) AS t,
           max(epoch_us(event_timestamp)) OVER (ORDER BY record_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
    FROM market
), closed AS (
    SELECT *, floor(t / 30000000)::BIGINT * 30000000 + 60000000 AS last_end FROM seen
)
SELECT record_id, symbol, event_timestamp, make_timestamp(wm) AS watermark_at_arrival,
    CAST(CASE WHEN wm IS NULL THEN 0 ELSE (CASE WHEN last_end <= wm THEN 1 ELSE 0 END) + (CASE WHEN last_end - 30000000 <= wm THEN 1 ELSE 0 END) END AS INTEGER) AS windows_closed,
    2 AS windows_total,
    coalesce(last_end <= wm, false) AS is_dropped
FROM closed
