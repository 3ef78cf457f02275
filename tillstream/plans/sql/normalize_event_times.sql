WITH $stored_events, $timed_events
SELECT source, record_id, "timestamp", t AS event_time,
       replace(strftime(t, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS wire_text,
       strftime(landed_at, '%Y-%m-%d_%H-%M_batch') AS batch_label
FROM (
    SELECT 'transaction_events' AS source, transaction_id AS record_id, "timestamp", t, landed_at FROM timed_tx
    UNION ALL SELECT 'user_events', event_id, "timestamp", t, landed_at FROM timed_ue
)
