-- Rows staged per source: every source row, repeats included.
SELECT 'auth_tokens' AS table_name, count(*) AS row_count FROM auth_tokens
UNION ALL
SELECT 'plan_subscriptions' AS table_name, count(*) AS row_count FROM plan_subscriptions
UNION ALL
SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL
SELECT 'monthly_sales' AS table_name, count(*) AS row_count FROM monthly_sales
UNION ALL
SELECT 'notification_settings' AS table_name, count(*) AS row_count FROM notification_settings
UNION ALL
SELECT 'listings' AS table_name, count(*) AS row_count FROM listings
UNION ALL
SELECT 'tracked_products' AS table_name, count(*) AS row_count FROM tracked_products
UNION ALL
SELECT 'tracked_keywords' AS table_name, count(*) AS row_count FROM tracked_keywords
