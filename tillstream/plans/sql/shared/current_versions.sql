current_versions AS (
    SELECT * FROM timed_tx WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY t DESC NULLS LAST, status IS NOT DISTINCT FROM 'pending', landed_at DESC,
                 status NULLS LAST, user_id NULLS LAST, total NULLS LAST
    ) = 1
)
