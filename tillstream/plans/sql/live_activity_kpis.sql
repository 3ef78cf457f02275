WITH $stored_events, $facts, $panels
SELECT panel, "position", label, value::BIGINT AS events
FROM panels WHERE panel IN ('most_used_browser', 'most_active_user', 'top_event_types')
