WITH $message_payloads, $decoded_events, $facts, $panels
SELECT panel AS metric, label, value::DOUBLE AS value FROM panels WHERE is_tile
