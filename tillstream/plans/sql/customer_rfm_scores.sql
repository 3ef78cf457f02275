WITH $stored_events, $timed_events,
bought AS (
    SELECT user_id, transaction_id, total, max(t)::DATE AS bought_on FROM timed_tx
    WHERE transaction_type = 'purchase' AND status = 'completed'
      AND COLUMNS(['transaction_id', 'user_id', 'total', 't']) IS NOT NULL
    GROUP BY ALL
),
buyers AS (
    SELECT user_id, ((SELECT max(bought_on) FROM bought) - max(bought_on))::INT AS recency_days,
           count(*) AS frequency, sum(total) AS spent, count(*) OVER () AS n
    FROM bought GROUP BY user_id
)
SELECT user_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS m_score
FROM buyers
