WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i
           WHERE i.order_id IN (SELECT id FROM shop_orders))
SELECT a.product_id AS product_a, c.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2
HAVING count(*) >= 3
