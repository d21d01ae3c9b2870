WITH owned AS (
  SELECT o.client_id, l.*, coalesce(l.product_cost + l.shipping_cost, 0) > 0 AS priced
  FROM listings l
  JOIN (SELECT DISTINCT token_id, client_id FROM auth_tokens WHERE client_id IS NOT NULL) o USING (token_id)
), best AS (
  SELECT client_id, asin, product_cost, shipping_cost FROM owned WHERE priced
  QUALIFY row_number() OVER (PARTITION BY client_id, asin
                             ORDER BY updated_at DESC, product_cost DESC, shipping_cost DESC) = 1
)
SELECT client_id, asin, count(*) AS unpriced_rows, any_value(b.product_cost) AS product_cost,
       any_value(b.shipping_cost) AS shipping_cost
FROM owned o JOIN best b USING (client_id, asin)
WHERE NOT priced AND is_active
GROUP BY client_id, asin
