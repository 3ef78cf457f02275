WITH $stored_events, $facts,
rates (currency, rate) AS (VALUES ('USD', 1), ('EUR', 1.10), ('GBP', 1.25), ('CAD', 0.75), ('AUD', 0.65))
SELECT user_id, count(*) AS orders, count(*) - count(rate) AS unconverted_orders,
       coalesce(sum(round(total::DECIMAL(30, 2) * rate, 2)), 0)::DOUBLE AS spend_usd
FROM (SELECT DISTINCT transaction_id, user_id, currency, total FROM fact_lines)
LEFT JOIN rates USING (currency)
GROUP BY ALL
