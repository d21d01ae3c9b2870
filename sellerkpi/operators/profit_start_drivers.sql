-- The cohorts of neighbouring months matched seller by seller.
WITH months AS (SELECT purchase_month, lag(purchase_month) OVER (ORDER BY purchase_month) AS earlier
                FROM (SELECT DISTINCT purchase_month FROM monthly_sales)),
weights AS (
  SELECT client_id, count(*) AS k,
         (SELECT count(*) FROM accounts a WHERE a.client_id = s.client_id AND a.profits_started) AS c
  FROM plan_subscriptions s WHERE NOT contains(plan_id, 'Free') GROUP BY client_id),
cohort AS (SELECT DISTINCT m.purchase_month, w.* FROM monthly_sales m
           JOIN weights w ON w.client_id IS NOT DISTINCT FROM m.client_id WHERE m.gross_sales > 0),
here AS (SELECT purchase_month, client_id, k, c, true AS is_here FROM cohort),
before AS (SELECT m.purchase_month, client_id, k, c, true AS was_here FROM cohort o JOIN months m ON m.earlier = o.purchase_month),
moves AS (
  SELECT coalesce(h.purchase_month, b.purchase_month) AS purchase_month, coalesce(h.k, b.k) AS k, coalesce(h.c, b.c) AS c,
         CASE WHEN is_here AND was_here THEN 'stayed' WHEN is_here THEN 'joined' ELSE 'left' END AS movement
  FROM here h FULL JOIN before b ON h.purchase_month = b.purchase_month AND h.client_id IS NOT DISTINCT FROM b.client_id)
SELECT g.purchase_month, g.movement, count(k) AS sellers, coalesce(sum(k * k * c), 0) AS matched_rows,
       coalesce(sum(k * greatest(k * c, 1)), 0) AS all_rows
FROM (SELECT purchase_month, unnest(['stayed', 'joined', 'left']) AS movement FROM months WHERE earlier IS NOT NULL) g
LEFT JOIN moves m USING (purchase_month, movement) GROUP BY ALL
