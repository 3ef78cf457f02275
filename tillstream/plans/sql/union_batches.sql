WITH $envelope_payloads, $decoded_events, $facts
SELECT batch_id, user_id, event_type, browser, device, session_id, search_query, product_id,
       doc ->> 'app_version' AS app_version
FROM fact_events
