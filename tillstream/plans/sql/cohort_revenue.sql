WITH $stored_events, $timed_events,
orders AS (
    SELECT transaction_id, transaction_type, user_id, currency, total,
           date_trunc('week', min(t))::DATE AS week
    FROM timed_tx
    WHERE status = 'completed' AND transaction_type IN ('purchase', 'refund', 'chargeback')
      AND COLUMNS(['transaction_id', 'user_id', 'currency', 'total', 't']) IS NOT NULL
    GROUP BY ALL
),
rates (currency, rate) AS (VALUES ('USD', 1.00), ('EUR', 1.10), ('GBP', 1.25), ('CAD', 0.75), ('AUD', 0.65)),
members AS (SELECT user_id, min(week) AS cohort_week FROM orders WHERE transaction_type = 'purchase' GROUP BY ALL),
weeks AS (
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
           count(DISTINCT user_id) FILTER (transaction_type = 'purchase') AS buyers,
           coalesce(sum(round(total * rate, 2)), 0) AS net_usd
    FROM orders JOIN members USING (user_id) LEFT JOIN rates USING (currency)
    WHERE week >= cohort_week
    GROUP BY ALL
)
SELECT cohort_week, week_offset, buyers, net_usd::DOUBLE AS net_usd, cohort_size,
       (sum(net_usd) OVER (PARTITION BY cohort_week ORDER BY week_offset))::DOUBLE / cohort_size AS usd_per_member
FROM weeks JOIN (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL) USING (cohort_week)
