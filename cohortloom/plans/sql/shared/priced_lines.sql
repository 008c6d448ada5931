-- The lines of known products with their exact amounts.
SELECT order_id, product_id, qty, cost,
       (1 - ifnull(discount_pct, 0)) * CAST(price AS DECIMAL(30, 4)) * qty AS line_revenue,
       CAST(cost AS DECIMAL(30, 4)) * qty AS line_cost
FROM shop_order_items JOIN shop_products ON id = product_id
