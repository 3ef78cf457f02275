SELECT DISTINCT * EXCLUDE (landed_at) FROM user_events
