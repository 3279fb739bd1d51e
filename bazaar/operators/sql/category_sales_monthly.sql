SELECT p.category_id, CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.quantity * i.price_snapshot) AS DECIMAL(38,2)) AS gross
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.id = i.order_id
LEFT JOIN products p ON p.id = i.product_id
GROUP BY 1, 2
