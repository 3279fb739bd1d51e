WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     per_order AS (SELECT order_id, count(*) AS n_lines, sum(quantity) AS n_units FROM i GROUP BY order_id)
SELECT o.user_id,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE payment_status = 'paid') AS BIGINT) AS paid_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS paid_total,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at,
       CAST(coalesce(sum(n_lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(n_units), 0) AS BIGINT) AS units
FROM o LEFT JOIN per_order p ON p.order_id = o.id
GROUP BY o.user_id
