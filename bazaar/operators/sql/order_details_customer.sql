WITH lookups AS (
  SELECT DISTINCT regexp_extract(path, '^/store/orders/([^/]+)$', 1) AS order_id, user_id
  FROM request_log
  WHERE method = 'GET' AND regexp_matches(path, '^/store/orders/[^/]+$') AND user_id IS NOT NULL),
lines AS (
  SELECT i.order_id,
         list({'quantity': i.quantity, 'price_snapshot': i.price_snapshot,
               'product_name_snapshot': i.product_name_snapshot, 'product_slug': p.slug} ORDER BY i.id) AS items
  FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN products p ON p.id = i.product_id
  GROUP BY i.order_id)
SELECT o.id AS order_id, o.user_id, o.status, o.total_amount, o.payment_status, o.payment_method,
       o.created_at,
       {'name': a.name, 'phone': a.phone, 'address_line1': a.address_line1, 'address_line2': a.address_line2,
        'city': a.city, 'state': a.state, 'country': a.country, 'pincode': a.pincode} AS address,
       coalesce(l.items, []) AS items
FROM shop_orders o
JOIN lookups k ON k.order_id = o.id AND k.user_id = o.user_id
JOIN shop_addresses a ON a.id = o.address_id
LEFT JOIN lines l ON l.order_id = o.id
