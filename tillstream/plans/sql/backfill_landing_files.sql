WITH $file_payloads, $decoded_events, $facts, $gold_inventory
SELECT * FROM gold_inventory
