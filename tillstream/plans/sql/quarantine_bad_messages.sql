WITH $message_payloads, $decoded_events
SELECT topic, partition_id, log_offset,
       CASE
           WHEN topic NOT IN ('transaction_events', 'user_events') THEN 'unknown_topic'
           WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
           WHEN try(decode(value)) IS NULL THEN 'bad_utf8'
           WHEN doc IS NULL THEN 'bad_json'
           WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
           ELSE 'wrong_type'
       END AS reason,
       octet_length(value) AS value_bytes
FROM payloads
ANTI JOIN tx USING (topic, partition_id, log_offset)
ANTI JOIN ue USING (topic, partition_id, log_offset)
