-- Per stored plan: whether it counts as paid, subscription rows, clients and active rows.
SELECT plan_id, coalesce(plan_id NOT LIKE '%Free%', false) AS paid,
       count(*) AS subscription_rows, count(DISTINCT client_id) AS clients,
       count(*) FILTER (WHERE state = 'active') AS active_rows
FROM plan_subscriptions GROUP BY plan_id
