WITH $stored_events, $facts,
browsing AS (
    SELECT user_id, count(*) AS events, count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
           count(DISTINCT session_id) AS sessions, first(browser ORDER BY uses DESC, browser) AS main_browser
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, browser) AS uses FROM fact_events) GROUP BY ALL
),
buying AS (
    SELECT user_id, count(DISTINCT transaction_id) AS transactions, sum(revenue) AS revenue
    FROM fact_lines GROUP BY ALL
)
SELECT user_id, coalesce(events, 0) AS events, coalesce(cart_adds, 0) AS cart_adds,
       coalesce(sessions, 0) AS sessions, main_browser, coalesce(transactions, 0) AS transactions,
       coalesce(revenue, 0)::DOUBLE AS revenue
FROM browsing FULL JOIN buying USING (user_id)
