SELECT order_id, paid_at, amount, customer_id, status, created_at AS ordered_at,
       paid_at < created_at AS before_order
FROM shop_payments JOIN shop_orders ON id = order_id
