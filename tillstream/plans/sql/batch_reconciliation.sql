WITH $envelope_payloads, $decoded_events, $facts,
stages (batch_id, stage) AS (
    SELECT batch_id, if(topic IN ('transaction_events', 'user_events'), 'routed', 'other') FROM payloads
    UNION ALL SELECT batch_id, 'transaction' FROM tx
    UNION ALL SELECT batch_id, 'event' FROM ue
    UNION ALL SELECT batch_id, 'without_lines' FROM tx WHERE coalesce(len(products), 0) = 0
    UNION ALL SELECT batch_id, 'line' FROM all_lines
    UNION ALL SELECT batch_id, 'kept_line' FROM fact_lines
    UNION ALL SELECT batch_id, 'kept_event' FROM fact_events
)
SELECT batch_id,
       count(*) FILTER (stage IN ('routed', 'other')) AS envelopes,
       count(*) FILTER (stage = 'other') AS other_topic,
       count(*) FILTER (stage = 'routed') - count(*) FILTER (stage IN ('transaction', 'event')) AS invalid,
       count(*) FILTER (stage = 'transaction') AS transactions,
       count(*) FILTER (stage = 'event') AS events,
       count(*) FILTER (stage = 'without_lines') AS without_lines,
       count(*) FILTER (stage = 'line') AS lines,
       count(*) FILTER (stage = 'kept_line') AS kept_lines,
       count(*) FILTER (stage = 'kept_event') AS kept_events
FROM stages GROUP BY ALL
