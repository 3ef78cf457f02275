tx AS (SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at) FROM transaction_events),
ue AS (SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at) FROM user_events)
