WITH volumes AS (
    SELECT batch_id, 'transaction_events' AS topic, count(*) FILTER (e.topic = 'transaction_events') AS messages
    FROM landing_envelopes e GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'user_events', count(*) FILTER (e.topic = 'user_events') FROM landing_envelopes e GROUP BY batch_id
),
compared AS (
    SELECT *, (sum(messages) OVER earlier)::DOUBLE / nullif(count(*) OVER earlier, 0) AS usual
    FROM volumes
    WINDOW earlier AS (PARTITION BY topic ORDER BY batch_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
dated AS (
    SELECT topic, try_strptime(batch_id, '%Y-%m-%d_%H-%M_batch') AS landed,
           (sum(messages) OVER recent)::DOUBLE / count(*) OVER recent AS usual
    FROM volumes
    WINDOW recent AS (PARTITION BY topic ORDER BY batch_id ROWS 4 PRECEDING)
),
gaps AS (SELECT *, lead(landed) OVER (PARTITION BY topic ORDER BY landed) AS next_landed FROM dated),
missed AS (
    SELECT topic, usual,
           unnest(generate_series(landed + INTERVAL 3 MINUTE, next_landed - INTERVAL 90 SECOND, INTERVAL 3 MINUTE)) AS due
    FROM gaps
)
SELECT *, CASE WHEN messages = 0 THEN 'silent' WHEN messages < usual / 2 THEN 'low' ELSE 'ok' END AS state
FROM compared
UNION ALL
SELECT strftime(due, '%Y-%m-%d_%H-%M_batch'), topic, 0, usual, 'missing' FROM missed
