WITH reversals AS (
    SELECT DISTINCT transaction_id, transaction_type, original_transaction_id, total FROM transaction_events
    WHERE transaction_type IN ('refund', 'chargeback') AND transaction_id IS NOT NULL AND total IS NOT NULL
),
matched AS (
    SELECT *, sum(abs(total)) OVER (PARTITION BY original_transaction_id) AS paid_back,
           (SELECT max(p.total) FROM transaction_events p
            WHERE p.transaction_type = 'purchase' AND p.transaction_id = r.original_transaction_id) AS paid
    FROM reversals r
)
SELECT transaction_id, transaction_type, original_transaction_id, total::DOUBLE AS total,
       paid::DOUBLE AS purchase_total, if(paid IS NULL, NULL, paid_back)::DOUBLE AS reversed_total,
       CASE
           WHEN original_transaction_id IS NULL THEN 'no_reference'
           WHEN paid IS NULL THEN 'unknown_purchase'
           WHEN paid_back > paid THEN 'over_reversed'
           ELSE 'matched'
       END AS outcome
FROM matched
