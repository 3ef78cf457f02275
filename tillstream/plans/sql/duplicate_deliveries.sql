WITH $stored_events,
deliveries AS (
    SELECT 'transaction_events' AS source, transaction_id AS record_id, landed_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE landed_at))) AS content
    FROM tx
    UNION ALL
    SELECT 'user_events', event_id, landed_at, to_json(struct_pack(*COLUMNS(* EXCLUDE landed_at))) FROM ue
)
SELECT source, record_id, count(*) AS deliveries, count(DISTINCT content) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM deliveries WHERE record_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
