WITH $stored_events, $timed_events,
reversals AS (
    SELECT transaction_id, transaction_type, original_transaction_id, min(t) AS reversed_at
    FROM timed_tx
    WHERE transaction_type IN ('refund', 'chargeback') AND transaction_id IS NOT NULL AND t IS NOT NULL
    GROUP BY ALL
),
bought AS (
    SELECT transaction_id AS original_transaction_id, min(t) AS bought_at
    FROM timed_tx WHERE transaction_type = 'purchase' AND t IS NOT NULL GROUP BY ALL
),
delays AS (
    SELECT transaction_type, (reversed_at::DATE - bought_at::DATE)::INT AS days, count(*) AS reversals
    FROM reversals JOIN bought USING (original_transaction_id) GROUP BY ALL
)
SELECT *, (sum(reversals) OVER (PARTITION BY transaction_type ORDER BY days))::DOUBLE
          / (sum(reversals) OVER (PARTITION BY transaction_type))::DOUBLE AS share_so_far
FROM delays
