WITH $stored_events, $timed_events,
settled AS (
    SELECT transaction_id, transaction_type, currency, total, min(t)::DATE AS sales_date
    FROM timed_tx
    WHERE status = 'completed' AND transaction_type IN ('purchase', 'refund', 'chargeback')
      AND COLUMNS(['t', 'transaction_id', 'currency', 'total']) IS NOT NULL
    GROUP BY ALL
)
SELECT sales_date, currency, count(*) AS transactions,
       sum(if(transaction_type = 'purchase', total, 0))::DOUBLE AS purchases,
       sum(if(transaction_type = 'refund', total, 0))::DOUBLE AS refunds,
       sum(if(transaction_type = 'chargeback', total, 0))::DOUBLE AS chargebacks,
       sum(total)::DOUBLE AS net,
       sum(sum(total)) OVER (calendar RANGE INTERVAL 6 DAY PRECEDING)::DOUBLE AS net_7_days,
       (sum(sum(total)) OVER calendar)::DOUBLE AS net_to_date
FROM settled GROUP BY sales_date, currency
WINDOW calendar AS (PARTITION BY currency ORDER BY sales_date)
