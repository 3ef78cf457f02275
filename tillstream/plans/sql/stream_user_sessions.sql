WITH $stored_events, $timed_events,
marked AS (
    SELECT *, t > lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE AS after_pause
    FROM timed_ue WHERE COLUMNS(['user_id', 't']) IS NOT NULL
)
SELECT user_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY t) AS pauses FROM marked)
GROUP BY user_id, pauses
