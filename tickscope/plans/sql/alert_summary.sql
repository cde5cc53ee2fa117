-- include: _alerts
SELECT count(*) AS alert_count, count(*) FILTER (WHERE anomaly_score > 5) AS critical_count, avg(anomaly_score) AS avg_score, count(DISTINCT symbol) AS symbol_count FROM alerts
