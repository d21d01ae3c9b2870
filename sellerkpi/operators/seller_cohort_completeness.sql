-- For each month and load day: the sellers with a positive row loaded by then, counted anew for every day.
WITH positive AS (
  SELECT purchase_month, coalesce(client_id::text, 'none') AS seller, loaded_at::date AS day
  FROM monthly_sales WHERE gross_sales > 0),
days AS (SELECT DISTINCT purchase_month, day FROM positive),
known AS (
  SELECT d.purchase_month, d.day, count(DISTINCT p.seller) AS known,
         count(DISTINCT p.seller) - count(DISTINCT p.seller) FILTER (WHERE p.day < d.day) AS new
  FROM days d JOIN positive p ON p.purchase_month = d.purchase_month AND p.day <= d.day GROUP BY ALL)
SELECT purchase_month, day AS loaded_on, new AS new_sellers, known AS known_sellers,
       known / (SELECT count(DISTINCT seller) FROM positive p WHERE p.purchase_month = known.purchase_month) AS completeness
FROM known WHERE new > 0
