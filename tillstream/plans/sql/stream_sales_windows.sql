WITH $message_payloads, $decoded_events, $timed_events
SELECT time_bucket(INTERVAL 3 MINUTE, t) AS window_start, currency, count(*) AS messages,
       count(*) FILTER (transaction_type IN ('refund', 'chargeback')) AS reversals,
       sum(total)::DOUBLE AS net_total
FROM timed_tx WHERE COLUMNS(['t', 'currency', 'total']) IS NOT NULL GROUP BY ALL
