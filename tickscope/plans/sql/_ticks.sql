-- Decoded tick records: the nine fields typed strictly, event time parsed.
WITH rec AS (
    SELECT record_id, broker_time, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM tick_records
), parsed AS (
    SELECT record_id, broker_time,
        CASE WHEN json_type(obj, '$.id') = 'VARCHAR' THEN json_extract_string(obj, '$.id')
             WHEN json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.id') AS VARCHAR) END AS id,
        CASE WHEN json_type(obj, '$.symbol') = 'VARCHAR' THEN json_extract_string(obj, '$.symbol')
             WHEN json_type(obj, '$.symbol') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.symbol') AS VARCHAR) END AS symbol,
        CASE WHEN json_type(obj, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(obj, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.market_cap') AS DOUBLE) END AS market_cap,
        CASE WHEN json_type(obj, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.volume') AS DOUBLE) END AS volume,
        CASE WHEN json_type(obj, '$.price_change_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.price_change_24h') AS DOUBLE) END AS price_change_24h,
        CASE WHEN json_type(obj, '$.last_updated') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(obj, '$.last_updated') AS BIGINT) END AS last_updated,
        CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN json_extract_string(obj, '$.timestamp')
             WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.timestamp') AS VARCHAR) END AS "timestamp",
        CASE WHEN json_type(obj, '$.source') = 'VARCHAR' THEN json_extract_string(obj, '$.source')
             WHEN json_type(obj, '$.source') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.source') AS VARCHAR) END AS source,
        obj IS NULL AS bad_json
    FROM rec
), clean AS (
    SELECT * EXCLUDE (bad_json) FROM parsed WHERE symbol IS NOT NULL AND price IS NOT NULL
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
             THEN TRY_CAST(replace(rtrim("timestamp", 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_timestamp
    FROM clean
), market AS (
    SELECT * FROM timed WHERE event_timestamp IS NOT NULL
)
