WITH $stored_events, $timed_events,
bought AS (
    SELECT transaction_id, user_id, min(t) AS purchase_time FROM timed_tx
    WHERE transaction_type = 'purchase' AND COLUMNS(['transaction_id', 'user_id', 't']) IS NOT NULL GROUP BY ALL
)
SELECT p.*, t AS event_time, event_id, session_id, device, browser
FROM bought p
LEFT JOIN timed_ue e ON e.user_id = p.user_id AND t BETWEEN purchase_time - INTERVAL 30 MINUTE AND purchase_time
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, p.user_id
    ORDER BY t DESC, event_id NULLS LAST, session_id NULLS LAST, device NULLS LAST, browser NULLS LAST
) = 1
