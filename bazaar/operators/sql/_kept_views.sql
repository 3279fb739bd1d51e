SELECT DISTINCT ON (v.id) v.id, v.product_id, v.user_id, v.viewed_at
FROM product_views v
WHERE v.product_id IN (SELECT id FROM products)
  AND (v.user_id IS NULL OR v.user_id IN (SELECT id FROM shop_users))
