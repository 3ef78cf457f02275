WITH $stored_events, $timed_events,
steps AS (
    SELECT page AS from_page, lead(page) OVER (PARTITION BY user_id, session_id ORDER BY t, page) AS to_page
    FROM (SELECT DISTINCT user_id, session_id, t, page FROM timed_ue) WHERE COLUMNS(*) IS NOT NULL
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps WHERE to_page IS NOT NULL GROUP BY from_page, to_page
