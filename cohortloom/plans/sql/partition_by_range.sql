SELECT *, if(year(created_at) = 2025 AND quarter(created_at) = 1, '2025q1', NULL) AS partition_name,
       partition_name IS NOT NULL AS accepted
FROM shop_orders
