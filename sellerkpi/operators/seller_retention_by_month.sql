WITH active AS (
  SELECT DISTINCT client_id, purchase_month FROM monthly_sales
  WHERE client_id IS NOT NULL AND gross_sales > 0
), born AS (
  SELECT client_id, min(purchase_month) AS first_month FROM active GROUP BY client_id
), cohort AS (
  SELECT first_month, count(*) AS cohort_sellers FROM born GROUP BY first_month
)
SELECT c.first_month, m.purchase_month, c.cohort_sellers, count(a.client_id) AS active_sellers,
       count(a.client_id) / c.cohort_sellers AS retention
FROM cohort c
JOIN (SELECT DISTINCT purchase_month FROM monthly_sales) m ON m.purchase_month >= c.first_month
LEFT JOIN (active a JOIN born b USING (client_id))
  ON b.first_month = c.first_month AND a.purchase_month = m.purchase_month
GROUP BY c.first_month, m.purchase_month, c.cohort_sellers
