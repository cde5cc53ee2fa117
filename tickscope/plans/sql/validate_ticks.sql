-- include: _ticks
, tagged AS (
    SELECT record_id,
        CASE WHEN bad_json THEN 'bad_json'
             WHEN symbol IS NULL OR price IS NULL THEN 'missing_field'
             WHEN isnan(price) OR isinf(price) OR price <= 0 THEN 'bad_price'
             WHEN NOT coalesce(regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?'), false)
                  OR TRY_CAST(replace(rtrim("timestamp", 'Z'), 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_time'
        END AS reject_reason
    FROM parsed
)
SELECT record_id, reject_reason IS NULL AS is_valid, reject_reason FROM tagged
