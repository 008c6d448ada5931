SELECT *, if(year(created_at) < 2026, 'p2025', NULL) AS partition_name,
       partition_name IS NOT NULL AS accepted
FROM shop_orders
