all_lines AS (
    SELECT *, billing_address.country AS country,
           item.product_id, item.product_name, item.quantity, item.unit_price
    FROM (SELECT *, unnest(products) AS item FROM tx)
),
fact_lines AS (
    SELECT *, quantity * unit_price * if(transaction_type = 'refund', -1, 1) AS revenue
    FROM all_lines
    WHERE COLUMNS(['transaction_id', 'user_id', 'transaction_type', 'timestamp', 'payment_method',
                   'currency', 'total', 'country', 'product_id', 'product_name', 'quantity',
                   'unit_price']) IS NOT NULL
),
fact_events AS (
    SELECT * FROM ue
    WHERE COLUMNS(['user_id', 'event_type', 'browser', 'device', 'session_id']) IS NOT NULL
)
