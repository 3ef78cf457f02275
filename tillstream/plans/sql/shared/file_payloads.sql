batch_files AS (
    SELECT *, regexp_extract(file_path, '([^/]*)\.json$', 1) AS batch_id
    FROM landing_files WHERE ends_with(file_path, '.json')
),
newest_batch AS (SELECT batch_id FROM batch_files ORDER BY modified_at DESC, file_path DESC LIMIT 1),
payloads AS (
    SELECT batch_id, element ->> 'Topic' AS topic, element -> 'Data' AS doc
    FROM (SELECT batch_id, unnest(json_extract(try_cast(content AS JSON), '$[*]')) AS element FROM batch_files)
)
