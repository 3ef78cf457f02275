WITH $envelope_payloads, $decoded_events, $facts
SELECT batch_id, 'fact_transactions' AS table_name, batch_id IN (SELECT batch_id FROM fact_lines) AS has_rows
FROM payloads
UNION SELECT batch_id, 'fact_user_events', batch_id IN (SELECT batch_id FROM fact_events) FROM payloads
