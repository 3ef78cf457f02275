payloads AS (
    SELECT topic, partition_id, log_offset, value, try_cast(try(decode(value)) AS JSON) AS doc
    FROM topic_messages
)
