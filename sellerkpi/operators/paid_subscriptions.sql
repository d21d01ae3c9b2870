-- Subscription rows on paid plans (case-sensitive 'Free' test, NULL plan unpaid).
SELECT client_id, plan_id FROM plan_subscriptions WHERE plan_id NOT LIKE '%Free%'
