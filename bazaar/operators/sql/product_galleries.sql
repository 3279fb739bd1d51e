SELECT product_id,
       list({'id': id, 'image_url': image_url, 'alt_text': alt_text, 'sort_order': sort_order}
            ORDER BY sort_order, id) AS images
FROM (SELECT DISTINCT * FROM product_images)
GROUP BY product_id
