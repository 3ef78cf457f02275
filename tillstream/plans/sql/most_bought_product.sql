WITH $stored_events, $facts,
counts AS (SELECT product_name, count(*) AS lines FROM fact_lines GROUP BY ALL)
(SELECT 'count' AS ordering, * FROM counts ORDER BY lines DESC, product_name LIMIT 1)
UNION ALL (SELECT 'name', * FROM counts ORDER BY product_name LIMIT 1)
