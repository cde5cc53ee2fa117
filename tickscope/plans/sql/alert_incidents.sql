-- include: _alerts
, windows AS (
    SELECT symbol, event_timestamp AS t, max(anomaly_score) FILTER (NOT isnan(anomaly_score)) AS score
    FROM alerts WHERE event_timestamp IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY symbol ORDER BY t) > INTERVAL 15 MINUTE, true)::INT AS opens FROM windows
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY symbol ORDER BY t) AS n FROM marked
)
SELECT symbol, min(t) AS started_at, max(t) AS ended_at, count(*) AS window_count, max(score) AS max_score
FROM numbered GROUP BY symbol, n
