SELECT * EXCLUDE (customer_id) FROM shop_events WHERE customer_id = 1
