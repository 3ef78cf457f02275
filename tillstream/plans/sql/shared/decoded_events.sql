tx AS (
    SELECT *, unnest(from_json(doc, '{
        "transaction_id": "TEXT", "user_id": "TEXT", "transaction_type": "TEXT", "timestamp": "TEXT",
        "status": "TEXT", "payment_method": "TEXT", "currency": "TEXT",
        "products": [{"product_id": "TEXT", "product_name": "TEXT",
                      "quantity": "BIGINT", "unit_price": "DECIMAL(12, 2)"}],
        "subtotal": "DECIMAL(18, 2)", "tax": "DECIMAL(18, 2)", "total": "DECIMAL(18, 2)",
        "billing_address": {"country": "TEXT"}, "shipping_address": {"country": "TEXT"},
        "original_transaction_id": "TEXT"}'))
    FROM payloads
    WHERE topic = 'transaction_events' AND json_type(doc) = 'OBJECT'
      AND list_has_all(['NULL', 'ARRAY'], json_type(doc, ['$.products']))
      AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.products[*]')
          || json_type(doc, ['$.billing_address', '$.shipping_address']))
      AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(doc, '$.products[*].quantity'))
      AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, '$.products[*].unit_price')
          || json_type(doc, ['$.subtotal', '$.tax', '$.total']))
),
ue AS (
    SELECT *, unnest(from_json(doc, '{
        "event_id": "TEXT", "user_id": "TEXT", "session_id": "TEXT", "event_type": "TEXT",
        "timestamp": "TEXT", "page": "TEXT", "device": "TEXT", "browser": "TEXT",
        "ip_address": "TEXT", "country": "TEXT", "city": "TEXT", "search_query": "TEXT",
        "element_id": "TEXT", "product_id": "TEXT", "quantity": "TEXT"}'))
    FROM payloads
    WHERE topic = 'user_events' AND json_type(doc) = 'OBJECT'
)
