-- Per source: all rows, distinct rows (NULLs equal) and rows missing their key.
SELECT 'auth_tokens' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM auth_tokens) d) AS distinct_rows,
       count(*) FILTER (WHERE token_id IS NULL) AS null_key_rows
FROM auth_tokens
UNION ALL
SELECT 'plan_subscriptions' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_subscriptions) d) AS distinct_rows,
       count(*) FILTER (WHERE client_id IS NULL) AS null_key_rows
FROM plan_subscriptions
UNION ALL
SELECT 'accounts' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts) d) AS distinct_rows,
       count(*) FILTER (WHERE client_id IS NULL) AS null_key_rows
FROM accounts
UNION ALL
SELECT 'monthly_sales' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_sales) d) AS distinct_rows,
       count(*) FILTER (WHERE client_id IS NULL) AS null_key_rows
FROM monthly_sales
UNION ALL
SELECT 'notification_settings' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_settings) d) AS distinct_rows,
       count(*) FILTER (WHERE client_id IS NULL) AS null_key_rows
FROM notification_settings
UNION ALL
SELECT 'listings' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM listings) d) AS distinct_rows,
       count(*) FILTER (WHERE token_id IS NULL) AS null_key_rows
FROM listings
UNION ALL
SELECT 'tracked_products' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tracked_products) d) AS distinct_rows,
       count(*) FILTER (WHERE product_id IS NULL) AS null_key_rows
FROM tracked_products
UNION ALL
SELECT 'tracked_keywords' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tracked_keywords) d) AS distinct_rows,
       count(*) FILTER (WHERE product_id IS NULL) AS null_key_rows
FROM tracked_keywords
