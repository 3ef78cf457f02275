WITH $stored_events, $timed_events, $current_versions
SELECT transaction_id, status, user_id, total::DOUBLE AS total, t AS event_time, landed_at
FROM current_versions
