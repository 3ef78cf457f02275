SELECT transaction_id, transaction_type, status,
       CASE WHEN total > 0 THEN '+' WHEN total <= 0 THEN '-' END AS direction,
       abs(total)::DOUBLE AS amount, len(products)::INT AS item_count
FROM transaction_events
