WITH $stored_events, $facts, $panels
SELECT split_part(panel, '_', 1) AS ranking, "position", label AS product_name, value::DOUBLE AS revenue
FROM panels WHERE panel IN ('top_products', 'bottom_products')
