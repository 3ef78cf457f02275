WITH files AS (
    SELECT *, ends_with(file_path, '.json') AS counts, try_cast(content AS JSON) AS doc FROM landing_files
)
SELECT file_path, strlen(content) AS size_bytes,
       CASE
           WHEN NOT counts THEN 'ignored'
           WHEN content = '' THEN 'blank'
           WHEN json_type(doc) IS DISTINCT FROM 'ARRAY' THEN 'broken'
           WHEN json_array_length(doc) = 0 THEN 'empty'
           ELSE 'ok'
       END AS state,
       CASE WHEN state IN ('empty', 'ok') THEN json_array_length(doc)::BIGINT END AS envelope_count,
       counts AND row_number() OVER (ORDER BY counts DESC, modified_at DESC, file_path DESC) = 1 AS is_latest
FROM files
