-- include: _alerts
SELECT row_number() OVER (ORDER BY event_timestamp, symbol COLLATE "C" NULLS LAST, record_id) AS position, event_timestamp, symbol, anomaly_score FROM alerts WHERE event_timestamp IS NOT NULL
