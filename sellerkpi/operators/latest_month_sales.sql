-- Every sales row of the table-wide latest month, before any other filter.
SELECT client_id, purchase_month, gross_sales, marketplace, loaded_at
FROM monthly_sales
WHERE purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
