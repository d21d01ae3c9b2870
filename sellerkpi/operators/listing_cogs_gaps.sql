-- Per paid recent seller: active listing rows on its tokens and those missing costs.
WITH sellers AS (
  SELECT DISTINCT client_id FROM monthly_sales
  WHERE purchase_month = (SELECT max(purchase_month) FROM monthly_sales) AND gross_sales > 0),
clients AS (
  SELECT client_id FROM plan_subscriptions
  WHERE plan_id NOT LIKE '%Free%' AND client_id IS NOT NULL
  INTERSECT
  SELECT client_id FROM sellers),
pairs AS (
  SELECT DISTINCT token_id, client_id FROM auth_tokens
  WHERE token_id IS NOT NULL AND client_id IN (SELECT client_id FROM clients))
SELECT p.client_id, count(*) AS listing_rows,
       count(*) FILTER (WHERE l.product_cost IS NULL) AS missing_product_cost,
       count(*) FILTER (WHERE l.shipping_cost IS NULL) AS missing_shipping_cost,
       count(*) FILTER (WHERE l.product_cost IS NULL OR l.shipping_cost IS NULL) AS zeroed_rows
FROM pairs p JOIN listings l ON l.token_id = p.token_id
WHERE l.is_active = true
GROUP BY p.client_id
