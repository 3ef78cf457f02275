WITH $stored_events, $facts
SELECT 'line' AS grain, coalesce(sum(total), 0)::DOUBLE AS total_sales, count(*) AS counted
FROM fact_lines
UNION ALL
SELECT 'transaction', coalesce(sum(total), 0)::DOUBLE, count(*)
FROM (SELECT DISTINCT transaction_id, user_id, total FROM fact_lines)
