WITH $stored_events, $timed_events
SELECT DISTINCT user_id, t AS failed_at,
       count(*) OVER (PARTITION BY user_id ORDER BY t RANGE INTERVAL 10 MINUTE PRECEDING) AS failures
FROM (
    SELECT DISTINCT user_id, transaction_id, t FROM timed_tx
    WHERE transaction_type = 'purchase' AND status = 'failed'
)
WHERE COLUMNS(*) IS NOT NULL QUALIFY failures >= 3
