WITH settled AS (
    SELECT DISTINCT transaction_id, transaction_type, products FROM transaction_events
    WHERE status = 'completed' AND transaction_id IS NOT NULL
      AND transaction_type IN ('purchase', 'refund', 'chargeback')
)
SELECT product_id,
       sum(if(transaction_type = 'purchase', quantity, 0))::BIGINT AS sold_units,
       sum(if(transaction_type = 'refund', quantity, 0))::BIGINT AS refunded_units,
       sum(if(transaction_type = 'chargeback', quantity, 0))::BIGINT AS charged_back_units,
       (refunded_units + charged_back_units) / nullif(sold_units, 0) AS return_rate
FROM (SELECT transaction_type, unnest(products, recursive := true) FROM settled)
WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY product_id
