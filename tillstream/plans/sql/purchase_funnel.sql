WITH $stored_events, $timed_events,
first_views AS (
    SELECT user_id, t::DATE AS funnel_date, min(t) AS viewed_at FROM timed_ue
    WHERE event_type = 'page_view' AND COLUMNS(['user_id', 't']) IS NOT NULL GROUP BY ALL
),
first_adds AS (
    SELECT *, (SELECT min(t) FROM timed_ue e WHERE e.user_id = v.user_id AND event_type = 'add_to_cart'
               AND t::DATE = funnel_date AND t >= viewed_at) AS carted_at
    FROM first_views v
),
stages AS (
    SELECT *, EXISTS (FROM timed_tx p WHERE p.user_id = a.user_id AND transaction_type = 'purchase'
                      AND status = 'completed' AND t::DATE = funnel_date AND t >= carted_at) AS bought
    FROM first_adds a
)
SELECT funnel_date, count(*) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (bought) AS purchased, purchased / viewed AS conversion
FROM stages GROUP BY funnel_date
