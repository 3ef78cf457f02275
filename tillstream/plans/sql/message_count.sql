SELECT batch_id, count(*) AS messages,
       count(*) FILTER (topic = 'transaction_events') AS transaction_messages,
       count(*) FILTER (topic = 'user_events') AS user_messages,
       count(*) FILTER (topic NOT IN ('transaction_events', 'user_events')) AS other_messages
FROM landing_envelopes GROUP BY ALL
