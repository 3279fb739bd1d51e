SELECT p.id AS product_id, p.stock,
  CAST((SELECT count(*) FROM product_notifications n WHERE n.product_id = p.id AND n.user_id IS NOT NULL
         AND (n.notified IS NULL OR NOT n.notified)) AS BIGINT) AS waiting,
  CAST((SELECT count(DISTINCT w.id) FROM wishlists w WHERE w.product_id = p.id) AS BIGINT) AS wishlisted,
  CAST((SELECT count(*) FROM ({kept_views}) v WHERE v.product_id = p.id
         AND v.viewed_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND v.viewed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS BIGINT) AS recent_views
FROM products p WHERE p.stock <= 0
