SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position, id, name, slug, created_at
FROM categories
