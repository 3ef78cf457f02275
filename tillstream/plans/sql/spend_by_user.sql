WITH $stored_events, $facts,
by_line AS (SELECT user_id, sum(total)::DOUBLE AS line_spend FROM fact_lines GROUP BY ALL),
by_order AS (
    SELECT user_id, sum(total)::DOUBLE AS transaction_spend
    FROM (SELECT DISTINCT transaction_id, user_id, total FROM fact_lines) GROUP BY ALL
)
SELECT * FROM by_line JOIN by_order USING (user_id)
