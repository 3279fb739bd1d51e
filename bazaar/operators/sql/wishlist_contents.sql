SELECT w.user_id,
       CAST(row_number() OVER (PARTITION BY w.user_id ORDER BY w.created_at DESC, w.id) AS INTEGER) AS position,
       w.id AS wishlist_id, p.id AS product_id, p.name, p.slug, p.price, p.sale_price,
       c.name AS category,
       CASE WHEN p.stock > 0 THEN 'in-stock' ELSE 'out-of-stock' END AS stock_status,
       coalesce((SELECT list(i.image_url ORDER BY i.sort_order, i.id) FROM product_images i
                 WHERE i.product_id = p.id), []) AS image_urls
FROM wishlists w JOIN products p ON p.id = w.product_id
LEFT JOIN categories c ON c.id = p.category_id
