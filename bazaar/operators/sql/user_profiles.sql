SELECT u.id, u.full_name, u.email, u.phone, u.role, u.created_at
FROM shop_users u
WHERE u.id IN (SELECT DISTINCT user_id FROM request_log
               WHERE method = 'GET' AND path = '/api/auth/me' AND user_id IS NOT NULL)
