SELECT p.id AS product_id, CAST(count(DISTINCT w.id) AS BIGINT) AS wishlist_count
FROM (SELECT DISTINCT id FROM products) p
LEFT JOIN wishlists w ON w.product_id = p.id
GROUP BY p.id
