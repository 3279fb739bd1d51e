WITH lines AS (
  SELECT i.order_id,
         list({'quantity': i.quantity, 'price': i.price_snapshot, 'name': i.product_name_snapshot, 'product_slug': p.slug} ORDER BY i.id) AS items
  FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN products p ON p.id = i.product_id
  GROUP BY i.order_id)
SELECT o.user_id,
       CAST(row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at DESC, o.id) AS INTEGER) AS position,
       o.id AS order_id, 'ORD-' || o.id AS order_number, o.status, o.total_amount, o.payment_status, o.payment_method,
       {'name': a.name, 'phone': a.phone, 'address_line1': a.address_line1, 'address_line2': a.address_line2,
        'city': a.city, 'state': a.state, 'country': a.country, 'pincode': a.pincode} AS address,
       coalesce(l.items, []) AS items
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN shop_addresses a ON a.id = o.address_id
LEFT JOIN lines l ON l.order_id = o.id
