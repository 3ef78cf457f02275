payloads AS (SELECT batch_id, topic, try_cast(data AS JSON) AS doc FROM landing_envelopes)
