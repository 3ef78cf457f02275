WITH $stored_events, $timed_events,
visits AS (
    SELECT DISTINCT user_id, date_trunc('week', t)::DATE AS monday
    FROM timed_ue WHERE COLUMNS(['user_id', 't']) IS NOT NULL
),
members AS (
    SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM visits GROUP BY user_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset, count(*) AS active_users,
       cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN members USING (user_id) GROUP BY cohort_week, week_offset, cohort_size
