WITH $stored_events, $facts, $panels
SELECT panel, "position", label, value::DOUBLE AS value FROM panels
