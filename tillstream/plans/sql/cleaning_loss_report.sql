WITH $stored_events, $facts,
required (table_name, names) AS (VALUES
    ('fact_transactions', ['transaction_id', 'user_id', 'transaction_type', 'timestamp', 'payment_method',
        'currency', 'total', 'country', 'product_id', 'product_name', 'quantity', 'unit_price']),
    ('fact_user_events', ['user_id', 'event_type', 'browser', 'device', 'session_id'])
),
candidates AS (
    SELECT table_name, list_filter(names, lambda name: json_type(fields, name) = 'NULL') AS missing
    FROM (
        SELECT 'fact_transactions' AS table_name, to_json(all_lines) AS fields FROM all_lines
        UNION ALL SELECT 'fact_user_events', to_json(ue) FROM ue
    ) JOIN required USING (table_name)
)
SELECT table_name, column_name, count(missing) AS candidate_rows,
       count(*) FILTER (len(missing) > 0) AS dropped_rows,
       count(*) FILTER (list_contains(missing, column_name)) AS null_rows,
       count(*) FILTER (missing = [column_name]) AS only_null_rows
FROM (SELECT table_name, unnest(names) AS column_name FROM required) LEFT JOIN candidates USING (table_name)
GROUP BY ALL
