WITH bought AS (
    SELECT payment_method, transaction_id, list(status) AS statuses,
           transaction_id IN (
               SELECT original_transaction_id FROM transaction_events WHERE transaction_type = 'chargeback'
           ) AS disputed
    FROM transaction_events
    WHERE transaction_type = 'purchase' AND transaction_id IS NOT NULL AND payment_method IS NOT NULL
    GROUP BY payment_method, transaction_id
)
SELECT payment_method, count(*) AS purchases,
       count(*) FILTER (list_contains(statuses, 'completed')) AS completed,
       count(*) FILTER (list_contains(statuses, 'failed')) AS failed,
       count(*) FILTER (list_contains(statuses, 'cancelled')) AS cancelled,
       count(*) FILTER (list_contains(statuses, 'pending')
                        AND NOT list_has_any(statuses, ['completed', 'failed', 'cancelled'])) AS still_pending,
       count(*) FILTER (disputed) AS charged_back,
       failed / purchases AS failure_rate, charged_back / purchases AS chargeback_rate
FROM bought GROUP BY payment_method
