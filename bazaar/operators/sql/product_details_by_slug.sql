SELECT p.slug, p.id AS product_id, p.name, p.price, p.sale_price, p.stock, p.stock_status,
       c.name AS category_name, c.slug AS category_slug,
       coalesce((SELECT list({'id': i.id, 'image_url': i.image_url, 'alt_text': i.alt_text,
                              'sort_order': i.sort_order} ORDER BY i.sort_order, i.id)
                 FROM product_images i WHERE i.product_id = p.id), []) AS images
FROM products p LEFT JOIN categories c ON c.id = p.category_id
WHERE p.is_visible
