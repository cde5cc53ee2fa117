WITH bodies AS (
    SELECT poll_id, polled_at, body FROM quote_polls WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), entries AS (
    SELECT poll_id, polled_at, k AS id, json_extract(body, '$."' || replace(k, '"', '\"') || '"') AS entry
    FROM bodies, UNNEST(json_keys(body)) AS t(k)
)
SELECT poll_id, id, upper(id) AS symbol,
    CASE WHEN json_type(entry, '$.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(entry, '$.usd') AS DOUBLE) END AS price,
    CASE WHEN json_type(entry, '$.usd_market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(entry, '$.usd_market_cap') AS DOUBLE) END AS market_cap,
    CASE WHEN json_type(entry, '$.usd_24h_vol') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(entry, '$.usd_24h_vol') AS DOUBLE) END AS volume,
    CASE WHEN json_type(entry, '$.usd_24h_change') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(entry, '$.usd_24h_change') AS DOUBLE) END AS price_change_24h,
    CASE WHEN json_type(entry, '$.last_updated_at') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(entry, '$.last_updated_at') AS BIGINT) END AS last_updated,
    strftime(timezone('UTC', polled_at), '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp",
    'quotefeed' AS source
FROM entries
WHERE json_type(entry) = 'OBJECT' AND json_exists(entry, '$.usd')
