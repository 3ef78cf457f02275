WITH steps AS (
    SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS step,
           count(key) OVER (PARTITION BY topic, partition_id, key) AS same_key
    FROM topic_messages
)
SELECT topic, partition_id, count(*) AS messages, min(log_offset) AS first_offset,
       max(log_offset) + 1 AS next_offset, count(*) FILTER (step > 1) AS gaps,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_offsets,
       max(same_key) AS hottest_key_messages
FROM steps GROUP BY ALL
