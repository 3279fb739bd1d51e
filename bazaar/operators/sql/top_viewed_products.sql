SELECT month, CAST(rank AS INTEGER) AS rank, product_id, views FROM (
  SELECT month, product_id, views,
         row_number() OVER (PARTITION BY month ORDER BY views DESC, product_id) AS rank
  FROM (SELECT CAST(date_trunc('month', viewed_at AT TIME ZONE 'UTC') AS DATE) AS month, product_id,
               CAST(count(*) AS BIGINT) AS views
        FROM ({kept_views}) GROUP BY 1, 2))
WHERE rank <= 10
