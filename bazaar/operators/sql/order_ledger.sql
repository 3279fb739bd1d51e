SELECT order_id, position, CAST(ceil(position / 20) AS BIGINT) AS page, 'ORD-' || order_id AS order_number,
       status, total_amount, created_at, customer_name
FROM (SELECT o.id AS order_id, o.status, o.total_amount, o.created_at, u.full_name AS customer_name,
             CAST(row_number() OVER (ORDER BY o.created_at DESC, o.id) AS BIGINT) AS position
      FROM (SELECT DISTINCT * FROM shop_orders) o JOIN shop_users u ON u.id = o.user_id)
