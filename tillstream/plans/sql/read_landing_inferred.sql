WITH RECURSIVE $file_payloads,
nodes (batch_id, parents, field_path, node) AS (
    SELECT batch_id, []::VARCHAR[], NULL::VARCHAR, doc FROM payloads WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT batch_id, list_append(parents, field_path),
           if(json_type(node) = 'ARRAY', field_path || '[]', concat_ws('.', field_path, child.key)), child.value
    FROM (FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')), json_each(node) child
),
typed AS (
    SELECT *, CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER'
                   ELSE nullif(json_type(node), 'NULL') END AS kind
    FROM nodes
),
paths AS (
    SELECT batch_id, field_path, any_value(parents) AS parents, count(kind) AS filled,
           min(try_cast(node::VARCHAR AS DOUBLE)) AS smallest, max(try_cast(node::VARCHAR AS DOUBLE)) AS greatest,
           CASE WHEN count(DISTINCT kind) != 1 OR min(kind) = 'VARCHAR' THEN 'string'
                WHEN min(kind) = 'OBJECT' THEN 'struct'
                WHEN min(kind) != 'NUMBER' THEN lower(min(kind))
                WHEN bool_or(regexp_matches(node::VARCHAR, '[.eE]')) THEN 'double'
                WHEN count(try_cast(node::VARCHAR AS BIGINT)) < count(kind) THEN 'decimal'
                ELSE 'bigint' END AS data_type
    FROM typed WHERE field_path IS NOT NULL GROUP BY batch_id, field_path
)
SELECT batch_id, field_path, data_type, filled,
       if(data_type = 'string', NULL, smallest) AS smallest, if(data_type = 'string', NULL, greatest) AS greatest
FROM paths p
WHERE NOT EXISTS (
    FROM paths above
    WHERE above.batch_id = p.batch_id AND above.data_type = 'string' AND list_contains(p.parents, above.field_path)
)
