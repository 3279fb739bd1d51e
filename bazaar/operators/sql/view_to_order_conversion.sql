WITH fv AS (SELECT product_id, user_id, min(viewed_at) AS first_view
            FROM ({kept_views}) WHERE user_id IS NOT NULL GROUP BY 1, 2),
     buys AS (SELECT DISTINCT i.product_id, o.user_id, o.created_at
              FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.id = i.order_id)
SELECT fv.product_id, CAST(count(*) AS BIGINT) AS viewers,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM buys b WHERE b.product_id = fv.product_id
              AND b.user_id = fv.user_id AND b.created_at >= fv.first_view)) AS BIGINT) AS buyers
FROM fv GROUP BY fv.product_id
