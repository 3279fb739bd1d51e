SELECT i.product_id, CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.quantity * i.price_snapshot) AS DECIMAL(38,2)) AS gross
FROM (SELECT DISTINCT * FROM order_items) i
WHERE i.order_id IN (SELECT id FROM shop_orders)
GROUP BY i.product_id
