WITH expected AS (
    SELECT *, list_transform(products, lambda item: item.quantity * item.unit_price) AS amounts,
           CASE WHEN list_count(amounts) = len(amounts) THEN coalesce(list_sum(amounts), 0) END AS summed,
           round(subtotal::DECIMAL(30, 2) * 0.05, 2) AS low,
           round(subtotal::DECIMAL(30, 2) * 0.10, 2) AS high,
           (subtotal::DECIMAL(30, 2) + tax) * if(transaction_type IN ('refund', 'chargeback'), -1, 1) AS due
    FROM transaction_events
)
SELECT transaction_id, summed::DOUBLE AS line_subtotal, low::DOUBLE AS tax_low, high::DOUBLE AS tax_high,
       due::DOUBLE AS expected_total, subtotal = summed AS subtotal_ok,
       tax BETWEEN low AND high AS tax_ok, total = due AS total_ok
FROM expected
