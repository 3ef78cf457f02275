WITH $stored_events, $timed_events,
visits AS (SELECT DISTINCT user_id, t::DATE AS seen FROM timed_ue WHERE COLUMNS(['user_id', 't']) IS NOT NULL)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (seen = activity_date) AS users_1_day,
       count(DISTINCT user_id) FILTER (seen > activity_date - 7) AS users_7_days,
       count(DISTINCT user_id) AS users_28_days
FROM (SELECT DISTINCT seen AS activity_date FROM visits)
JOIN visits ON seen BETWEEN activity_date - 27 AND activity_date
GROUP BY ALL
