SELECT id, slug, title, created_at, position, CAST(ceil(position / 10) AS BIGINT) AS page
FROM (SELECT id, slug, title, created_at,
             CAST(row_number() OVER (ORDER BY created_at DESC, id) AS BIGINT) AS position
      FROM (SELECT DISTINCT id, slug, title, created_at FROM blogs))
