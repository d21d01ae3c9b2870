WITH days AS (
  SELECT client_id, CAST(started_at AS DATE) AS day,
         bool_or(coalesce(strpos(plan_id, 'Free') = 0, false)) AS paid
  FROM plan_subscriptions WHERE client_id IS NOT NULL GROUP BY ALL
)
SELECT b.client_id, b.day AS changed_on, a.day AS previous_on, b.paid
FROM days b ASOF JOIN days a ON a.client_id = b.client_id AND b.day > a.day
WHERE a.paid <> b.paid
