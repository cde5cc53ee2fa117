-- include: _features
SELECT symbol, price, anomaly_score, is_price_anomaly, is_volume_anomaly, event_timestamp, 'ALERT' AS event_type FROM flagged WHERE is_anomaly
