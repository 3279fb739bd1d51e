SELECT o.id AS order_id, o.payment_status, o.total_amount,
       coalesce(l.total, 0) AS lines_total, o.total_amount - coalesce(l.total, 0) AS difference
FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN (SELECT order_id, sum(quantity * price_snapshot) AS total
           FROM (SELECT DISTINCT ON (id) * FROM order_items) GROUP BY order_id) l ON l.order_id = o.id
WHERE o.total_amount <> coalesce(l.total, 0)
