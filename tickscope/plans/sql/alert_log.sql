-- include: _alerts
SELECT row_number() OVER (ORDER BY anomaly_score DESC NULLS LAST, event_timestamp ASC NULLS LAST, symbol COLLATE "C" ASC NULLS LAST, record_id) AS position, record_id, symbol, price, anomaly_score, is_price_anomaly, is_volume_anomaly, event_timestamp FROM alerts
