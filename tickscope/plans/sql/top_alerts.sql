-- include: _alerts
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC NULLS LAST, event_timestamp ASC NULLS LAST, symbol COLLATE "C" ASC NULLS LAST, record_id) AS INTEGER) AS position, record_id, symbol, anomaly_score, event_timestamp FROM alerts ORDER BY anomaly_score DESC NULLS LAST, event_timestamp ASC NULLS LAST, symbol COLLATE "C" ASC NULLS LAST, record_id LIMIT 3
