WITH lines AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items
    WHERE order_id IN (SELECT id FROM shop_orders WHERE status = 'paid')
      AND product_id IN (SELECT id FROM shop_products)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM lines
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::int
           AS position,
       b.product_id AS partner_id, count(*) AS together, count(*) / a.baskets AS confidence,
       count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT order_id) FROM lines)) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
QUALIFY position <= 10
