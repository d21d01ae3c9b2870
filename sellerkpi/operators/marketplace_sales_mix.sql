-- Per marketplace in the latest month: recent sellers, positive rows and their gross sales.
SELECT marketplace,
       count(DISTINCT coalesce(CAST(client_id AS VARCHAR), 'null')) AS recent_sellers,
       count(*) AS positive_rows, round(sum(gross_sales), 2) AS gross_sales
FROM monthly_sales
WHERE purchase_month = (SELECT max(purchase_month) FROM monthly_sales) AND gross_sales > 0
GROUP BY marketplace
