WITH $stored_events, $timed_events
SELECT user_id, session_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       first(page ORDER BY t, page) FILTER (page IS NOT NULL) AS entry_page,
       first(page ORDER BY t DESC, page) FILTER (page IS NOT NULL) AS exit_page,
       count(*) FILTER (page = 'checkout') > 0 AS reached_checkout
FROM (SELECT DISTINCT event_id, user_id, session_id, event_type, t, page FROM timed_ue)
WHERE COLUMNS(['user_id', 'session_id', 't']) IS NOT NULL GROUP BY ALL
