-- Each declared source column with the type found in the stored table.
WITH declared(table_name, column_name, declared_type) AS (VALUES
  ('auth_tokens', 'token_id', 'bigint'),
  ('auth_tokens', 'client_id', 'bigint'),
  ('auth_tokens', 'auth_token', 'string'),
  ('auth_tokens', 'region', 'string'),
  ('auth_tokens', 'status', 'boolean'),
  ('auth_tokens', 'seller_ref', 'string'),
  ('auth_tokens', 'created_at', 'timestamp'),
  ('auth_tokens', 'updated_at', 'timestamp'),
  ('plan_subscriptions', 'client_id', 'bigint'),
  ('plan_subscriptions', 'plan_id', 'string'),
  ('plan_subscriptions', 'subscription_ref', 'string'),
  ('plan_subscriptions', 'state', 'string'),
  ('plan_subscriptions', 'started_at', 'timestamp'),
  ('accounts', 'client_id', 'bigint'),
  ('accounts', 'profits_started', 'boolean'),
  ('accounts', 'created_at', 'timestamp'),
  ('accounts', 'home_region', 'string'),
  ('monthly_sales', 'client_id', 'bigint'),
  ('monthly_sales', 'purchase_month', 'date'),
  ('monthly_sales', 'gross_sales', 'double'),
  ('monthly_sales', 'marketplace', 'string'),
  ('monthly_sales', 'loaded_at', 'timestamp'),
  ('notification_settings', 'client_id', 'bigint'),
  ('notification_settings', 'daily', 'int'),
  ('notification_settings', 'weekly', 'int'),
  ('notification_settings', 'monthly', 'int'),
  ('notification_settings', 'updated_at', 'timestamp'),
  ('listings', 'token_id', 'bigint'),
  ('listings', 'asin', 'string'),
  ('listings', 'product_cost', 'double'),
  ('listings', 'shipping_cost', 'double'),
  ('listings', 'is_active', 'boolean'),
  ('listings', 'sku', 'string'),
  ('listings', 'title', 'string'),
  ('listings', 'updated_at', 'timestamp'),
  ('tracked_products', 'product_id', 'bigint'),
  ('tracked_products', 'client_id', 'bigint'),
  ('tracked_products', 'asin', 'string'),
  ('tracked_products', 'marketplace', 'string'),
  ('tracked_products', 'created_at', 'timestamp'),
  ('tracked_keywords', 'product_id', 'bigint'),
  ('tracked_keywords', 'phrase_id', 'bigint'),
  ('tracked_keywords', 'added_at', 'timestamp')),
found AS (
  SELECT 'auth_tokens' AS table_name, column_name, column_type FROM (DESCRIBE auth_tokens)
  UNION ALL
  SELECT 'plan_subscriptions' AS table_name, column_name, column_type FROM (DESCRIBE plan_subscriptions)
  UNION ALL
  SELECT 'accounts' AS table_name, column_name, column_type FROM (DESCRIBE accounts)
  UNION ALL
  SELECT 'monthly_sales' AS table_name, column_name, column_type FROM (DESCRIBE monthly_sales)
  UNION ALL
  SELECT 'notification_settings' AS table_name, column_name, column_type FROM (DESCRIBE notification_settings)
  UNION ALL
  SELECT 'listings' AS table_name, column_name, column_type FROM (DESCRIBE listings)
  UNION ALL
  SELECT 'tracked_products' AS table_name, column_name, column_type FROM (DESCRIBE tracked_products)
  UNION ALL
  SELECT 'tracked_keywords' AS table_name, column_name, column_type FROM (DESCRIBE tracked_keywords)),
found_spark AS (
  SELECT table_name, column_name,
         CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
              WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
              ELSE lower(column_type) END AS found_type
  FROM found)
SELECT d.table_name, d.column_name, d.declared_type, f.found_type,
       coalesce(f.found_type = d.declared_type, false) AS ok
FROM declared d
LEFT JOIN found_spark f ON f.table_name = d.table_name AND f.column_name = d.column_name
