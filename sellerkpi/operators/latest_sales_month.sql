-- The latest purchase month of the whole sales table.
SELECT max(purchase_month) AS latest_month FROM monthly_sales
