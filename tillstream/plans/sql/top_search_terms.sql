WITH searched AS (
    SELECT DISTINCT trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' ') AS term,
           event_id, user_id, "timestamp"
    FROM user_events WHERE event_type = 'search'
)
SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INT AS "position",
       term, count(*) AS searches, count(DISTINCT user_id) AS users
FROM searched WHERE term <> '' GROUP BY term QUALIFY "position" <= 100
