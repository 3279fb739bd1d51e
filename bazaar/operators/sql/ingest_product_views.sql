SELECT id, product_id, user_id, viewed_at, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS view_date
FROM ({kept_views})
