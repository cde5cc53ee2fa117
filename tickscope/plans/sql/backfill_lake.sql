-- include: _ticks
, bodies AS (
    SELECT poll_id, polled_at, body, json_keys(body) AS ids FROM quote_polls WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), places AS (
    SELECT *, UNNEST(range(1, len(ids) + 1)) AS place FROM bodies
), entries AS (
    SELECT poll_id, polled_at, place, ids[place] AS id,
           json_extract(body, '$."' || replace(ids[place], '"', '\"') || '"') AS entry
    FROM places
), quotes AS (
    SELECT poll_id, place, id, upper(id) AS symbol, CAST(json_extract(entry, '$.usd') AS DOUBLE) AS price,
        CASE WHEN json_type(entry, '$.usd_market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(entry, '$.usd_market_cap') AS DOUBLE) END AS market_cap,
        CASE WHEN json_type(entry, '$.usd_24h_vol') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(entry, '$.usd_24h_vol') AS DOUBLE) END AS volume,
        CASE WHEN json_type(entry, '$.usd_24h_change') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(entry, '$.usd_24h_change') AS DOUBLE) END AS price_change_24h,
        CASE WHEN json_type(entry, '$.last_updated_at') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(entry, '$.last_updated_at') AS BIGINT) END AS last_updated,
        timezone('UTC', polled_at) AS event_timestamp
    FROM entries WHERE json_type(entry) = 'OBJECT' AND json_type(entry, '$.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, last_updated, CASE WHEN last_updated IS NULL THEN event_timestamp END
                                 ORDER BY poll_id, place) AS n
    FROM quotes
)
SELECT poll_id, id, symbol, price, market_cap, volume, price_change_24h, last_updated, event_timestamp
FROM ranked q WHERE n = 1 AND NOT EXISTS (
    SELECT 1 FROM timed t WHERE t.symbol = q.symbol AND t.last_updated IS NOT DISTINCT FROM q.last_updated
        AND (q.last_updated IS NOT NULL OR t.event_timestamp = q.event_timestamp))
