SELECT *, CAST(CASE WHEN year(created_at) < 2025 THEN 1 WHEN year(created_at) > 2025 THEN 6
                    ELSE 1 + quarter(created_at) END AS INT) AS partition_no
FROM shop_orders
