SELECT read_no, id, happened_at, payload
FROM shop_events JOIN (VALUES (2, 1), (3, 123)) AS reads(read_no, customer_id) USING (customer_id)
