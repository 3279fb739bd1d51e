SELECT product_id, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS view_date,
       CAST(count(*) AS BIGINT) AS views, CAST(count(user_id) AS BIGINT) AS logged_in_views,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users
FROM ({kept_views})
GROUP BY 1, 2
