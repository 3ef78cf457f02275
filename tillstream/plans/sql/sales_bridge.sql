WITH $stored_events, $facts,
rates (currency, rate) AS (
    VALUES ('USD', 1), ('EUR', 1.10), ('GBP', 1.25), ('CAD', 0.75), ('AUD', 0.65)
),
placed AS (SELECT DISTINCT transaction_id, user_id, currency, total FROM fact_lines),
paid AS (
    SELECT DISTINCT transaction_id, user_id, currency, total
    FROM fact_lines WHERE status = 'completed'
),
steps (position, step, sales) AS (
    SELECT 1, 'dashboard_total', coalesce(sum(total), 0) FROM fact_lines
    UNION ALL SELECT 2, 'each_order_once', coalesce(sum(total), 0) FROM placed
    UNION ALL SELECT 3, 'completed_only', coalesce(sum(total), 0) FROM paid
    UNION ALL SELECT 4, 'known_currencies', coalesce(sum(total), 0)
    FROM paid JOIN rates USING (currency)
    UNION ALL SELECT 5, 'in_dollars', coalesce(sum(round(total::DECIMAL(30, 2) * rate, 2)), 0)
    FROM paid JOIN rates USING (currency)
)
SELECT position, step, steps.sales::DOUBLE AS sales,
       (steps.sales - lag(steps.sales) OVER (ORDER BY position))::DOUBLE AS change
FROM steps
