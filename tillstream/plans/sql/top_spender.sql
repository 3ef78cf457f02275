WITH $stored_events, $facts,
amounts AS (
    SELECT 'line' AS grain, transaction_id, user_id, total FROM fact_lines
    UNION ALL SELECT DISTINCT 'transaction', transaction_id, user_id, total FROM fact_lines
)
SELECT grain, user_id, sum(total)::DOUBLE AS spend
FROM amounts GROUP BY grain, user_id
QUALIFY row_number() OVER (PARTITION BY grain ORDER BY sum(total) DESC, user_id) = 1
