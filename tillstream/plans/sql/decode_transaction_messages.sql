WITH $message_payloads, $decoded_events
SELECT partition_id, log_offset, transaction_id, user_id, transaction_type, "timestamp", status,
       payment_method, currency, subtotal::DOUBLE AS subtotal, tax::DOUBLE AS tax,
       total::DOUBLE AS total, original_transaction_id, billing_address.country AS billing_country,
       shipping_address.country AS shipping_country, len(products)::INT AS item_count,
       list_sum(list_transform(products, lambda item: item.quantity))::BIGINT AS units
FROM tx
