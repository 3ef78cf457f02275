instants AS (
    SELECT "timestamp", try_cast(rtrim("timestamp", 'Z') AS TIMESTAMP) AS t
    FROM (SELECT "timestamp" FROM tx UNION SELECT "timestamp" FROM ue)
    WHERE regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
      AND "timestamp" NOT LIKE '0000%'
),
timed_tx AS (SELECT * FROM tx LEFT JOIN instants USING ("timestamp")),
timed_ue AS (SELECT * FROM ue LEFT JOIN instants USING ("timestamp"))
