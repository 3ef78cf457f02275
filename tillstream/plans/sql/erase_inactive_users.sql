WITH active AS (
    SELECT DISTINCT user_id
    FROM (SELECT user_id, landed_at FROM transaction_events UNION ALL SELECT user_id, landed_at FROM user_events)
    WHERE epoch_us(landed_at) >= epoch_us(TIMESTAMP '2026-02-16 00:00:00')
), files AS (
    SELECT file_path, CASE WHEN json_type(try_cast(content AS JSON)) = 'ARRAY' THEN content::JSON END AS doc
    FROM archive_files
), records AS (
    SELECT 'archive_files' AS source, file_path AS location,
           CASE WHEN json_type(element, '$.Data.user_id') = 'VARCHAR' THEN element ->> '$.Data.user_id' END AS owner
    FROM (SELECT file_path, unnest(json_extract(doc, '$[*]')) AS element FROM files)
    UNION ALL SELECT 'gold_transactions', batch_id, user_id FROM gold_transactions
    UNION ALL SELECT 'gold_user_events', batch_id, user_id FROM gold_user_events
    UNION ALL SELECT 'gold_dimensions', batch_id, CASE WHEN table_name = 'dim_users' THEN member END FROM gold_dimensions
), judged AS (
    SELECT *, owner IS NOT NULL AND user_id IS NULL AS goes FROM records LEFT JOIN active ON owner = user_id
)
SELECT source, location, count(*) FILTER (NOT goes) AS kept, count(*) FILTER (goes) AS erased,
       count(DISTINCT owner) FILTER (goes) AS erased_users
FROM judged GROUP BY source, location
UNION ALL SELECT 'archive_files', file_path, 0, 0, 0 FROM files WHERE json_array_length(doc) = 0
UNION ALL SELECT 'archive_files', file_path, NULL, NULL, NULL FROM files WHERE doc IS NULL
