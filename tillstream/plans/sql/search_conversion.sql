WITH $stored_events, $timed_events,
searches AS (
    SELECT DISTINCT trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' ') AS term, event_id, user_id, t
    FROM timed_ue WHERE event_type = 'search' AND user_id IS NOT NULL AND t IS NOT NULL
),
followed AS (
    SELECT term, EXISTS (
        FROM timed_ue a WHERE a.event_type = 'add_to_cart' AND a.user_id = s.user_id
          AND a.t BETWEEN s.t AND s.t + INTERVAL 10 MINUTE
    ) AS led_to_cart
    FROM searches s WHERE term <> ''
)
SELECT term, count(*) AS searches, count(*) FILTER (led_to_cart) AS carted, carted / searches AS conversion
FROM followed GROUP BY term
