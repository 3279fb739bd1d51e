WITH e AS (SELECT * FROM ({kept_views}) WHERE user_id IS NOT NULL),
     f AS (SELECT *, CASE WHEN lag(viewed_at) OVER w IS NULL
                            OR viewed_at - lag(viewed_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at, id)),
     g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY viewed_at, id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(viewed_at) AS session_start, max(viewed_at) AS session_end,
       CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products
FROM g GROUP BY user_id, sid
