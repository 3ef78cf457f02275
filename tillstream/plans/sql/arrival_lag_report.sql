WITH $stored_events, $timed_events,
lags AS (
    SELECT 'transaction_events' AS source, landed_at, (epoch_us(landed_at) - epoch_us(t)) / 1e6 AS lag FROM timed_tx
    UNION ALL SELECT 'user_events', landed_at, (epoch_us(landed_at) - epoch_us(t)) / 1e6 FROM timed_ue
)
SELECT source, landed_at::DATE AS landed_date, count(*) AS deliveries, count(*) - count(lag) AS untimed,
       count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 3600) AS late,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM lags GROUP BY ALL
