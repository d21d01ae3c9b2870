-- Monthly funnel: sellers with positive sales, those on a paid plan, paid ones started.
WITH months AS (
  SELECT purchase_month, client_id, bool_or(coalesce(gross_sales > 0, false)) AS positive
  FROM monthly_sales WHERE purchase_month IS NOT NULL GROUP BY purchase_month, client_id),
paid AS (SELECT DISTINCT client_id, true AS paid FROM plan_subscriptions
         WHERE plan_id NOT LIKE '%Free%'),
started AS (SELECT DISTINCT client_id, true AS started FROM accounts
            WHERE profits_started = true AND client_id IS NOT NULL)
SELECT m.purchase_month,
       count(*) FILTER (WHERE m.positive) AS recent_sellers,
       count(*) FILTER (WHERE m.positive AND p.paid) AS paid_sellers,
       count(*) FILTER (WHERE m.positive AND p.paid AND st.started) AS started_sellers
FROM months m
LEFT JOIN paid p ON m.client_id IS NOT DISTINCT FROM p.client_id
LEFT JOIN started st ON m.client_id = st.client_id
GROUP BY m.purchase_month
