SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY is_default DESC, created_at DESC, id) AS INTEGER) AS position,
       id AS address_id, name, city, pincode, is_default
FROM (SELECT DISTINCT * FROM shop_addresses)
