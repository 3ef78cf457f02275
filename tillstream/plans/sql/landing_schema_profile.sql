WITH $envelope_payloads,
objects AS (SELECT *, row_number() OVER () AS envelope FROM payloads WHERE json_type(doc) = 'OBJECT')
SELECT topic, regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS field_path,
       CASE
           WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           WHEN node.type = 'VARCHAR' THEN 'string'
           ELSE lower(node.type)
       END AS json_type,
       count(DISTINCT envelope) AS envelopes, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM objects, json_tree(doc) AS node
WHERE node.parent IS NOT NULL
GROUP BY ALL
