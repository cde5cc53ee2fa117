-- Decoded alert records; alerts are those with event_type exactly ALERT.
WITH rec AS (
    SELECT record_id, broker_time,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM alert_records
), decoded AS (
    SELECT record_id, broker_time,
        CASE WHEN json_type(obj, '$.symbol') = 'VARCHAR' THEN json_extract_string(obj, '$.symbol')
             WHEN json_type(obj, '$.symbol') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.symbol') AS VARCHAR) END AS symbol,
        CASE WHEN json_type(obj, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(obj, '$.anomaly_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.anomaly_score') AS DOUBLE) END AS anomaly_score,
        CASE WHEN json_type(obj, '$.is_price_anomaly') = 'BOOLEAN' THEN CAST(json_extract(obj, '$.is_price_anomaly') AS BOOLEAN) END AS is_price_anomaly,
        CASE WHEN json_type(obj, '$.is_volume_anomaly') = 'BOOLEAN' THEN CAST(json_extract(obj, '$.is_volume_anomaly') AS BOOLEAN) END AS is_volume_anomaly,
        CASE WHEN json_type(obj, '$.event_timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(obj, '$.event_timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
             THEN TRY_CAST(replace(rtrim(json_extract_string(obj, '$.event_timestamp'), 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_timestamp,
        CASE WHEN json_type(obj, '$.event_type') = 'VARCHAR' THEN json_extract_string(obj, '$.event_type')
             WHEN json_type(obj, '$.event_type') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.event_type') AS VARCHAR) END AS event_type
    FROM rec
), alerts AS (
    SELECT * FROM decoded WHERE event_type = 'ALERT'
)
