WITH $stored_events, $timed_events, $facts
SELECT t::DATE AS event_date, count(*) AS lines, count(DISTINCT transaction_id) AS transactions,
       sum(quantity)::BIGINT AS units, sum(total)::DOUBLE AS line_total
FROM fact_lines LEFT JOIN instants USING ("timestamp") GROUP BY ALL
