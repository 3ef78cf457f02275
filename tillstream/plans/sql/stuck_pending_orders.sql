WITH $stored_events, $timed_events, $current_versions,
first_seen AS (SELECT transaction_id, min(landed_at) AS pending_since FROM tx WHERE status = 'pending' GROUP BY ALL)
SELECT transaction_id, user_id, total::DOUBLE AS total, pending_since,
       (epoch_us((SELECT max(landed_at) FROM tx)) - epoch_us(pending_since)) // 3600000000 AS hours_pending
FROM current_versions JOIN first_seen USING (transaction_id) WHERE status = 'pending' AND hours_pending >= 24
