WITH $stored_events, $timed_events
SELECT time_bucket(INTERVAL 15 MINUTE, t) - to_minutes(back) AS window_start, device,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timed_ue)
WHERE COLUMNS(['user_id', 'device', 't']) IS NOT NULL GROUP BY ALL
