WITH landing_files AS (FROM archive_files), $file_payloads, $decoded_events, $facts, $gold_inventory,
counts (table_name, batch_id, expected, stored) AS (
    SELECT table_name, batch_id, row_count, 0 FROM gold_inventory
    UNION ALL SELECT 'fact_transactions', batch_id, 0, 1 FROM gold_transactions
    UNION ALL SELECT 'fact_user_events', batch_id, 0, 1 FROM gold_user_events
    UNION ALL SELECT table_name, batch_id, 0, 1 FROM gold_dimensions
)
SELECT table_name, batch_id, sum(expected)::BIGINT AS expected_rows, sum(stored)::BIGINT AS stored_rows,
       CASE WHEN stored_rows = expected_rows THEN 'complete' WHEN stored_rows = 0 THEN 'missing'
            WHEN stored_rows < expected_rows THEN 'short' ELSE 'surplus' END AS state
FROM counts GROUP BY table_name, batch_id
