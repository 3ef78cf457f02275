WITH $stored_events, $timed_events,
settled AS (
    SELECT transaction_id, transaction_type, currency, total,
           min(t)::DATE AS sales_date, min(landed_at)::DATE AS landed_date
    FROM timed_tx
    WHERE status = 'completed' AND transaction_type IN ('purchase', 'refund', 'chargeback')
      AND COLUMNS(['t', 'transaction_id', 'currency', 'total']) IS NOT NULL
    GROUP BY ALL
)
SELECT sales_date, currency,
       sum(if(landed_date <= sales_date, total, 0))::DOUBLE AS net_at_close,
       sum(total)::DOUBLE AS net_now,
       count(*) FILTER (landed_date > sales_date) AS late_transactions,
       greatest(max(landed_date) - sales_date, 0)::INT AS days_open
FROM settled GROUP BY sales_date, currency
