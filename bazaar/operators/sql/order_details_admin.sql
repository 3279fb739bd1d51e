WITH lines AS (
  SELECT order_id, list({'name': product_name_snapshot, 'quantity': quantity, 'price': price_snapshot} ORDER BY id) AS items
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.id AS order_id, o.user_id, o.status, o.total_amount, o.payment_status, o.payment_method,
       o.address_id, o.created_at, u.full_name AS customer_name, u.email,
       coalesce(l.items, []) AS items
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN shop_users u ON u.id = o.user_id
LEFT JOIN lines l ON l.order_id = o.id
