-- uses: sales
SELECT order_id, ifnull(revenue, 0) AS due, count(amount) AS payments,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(24, 2)) AS received,
       CAST(received - due AS DECIMAL(24, 2)) AS difference,
       CASE WHEN revenue IS NULL THEN 'no_sale' WHEN difference = 0 THEN 'settled'
            WHEN payments = 0 THEN 'missing' WHEN difference < 0 THEN 'short'
            ELSE 'over' END AS state
FROM (SELECT id AS order_id FROM shop_orders)
LEFT JOIN sales USING (order_id)
LEFT JOIN shop_payments USING (order_id)
GROUP BY order_id, revenue
HAVING revenue IS NOT NULL OR payments > 0
