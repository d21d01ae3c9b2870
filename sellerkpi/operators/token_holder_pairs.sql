-- Distinct (status, client, region) with their token rows.
SELECT status, client_id, region, count(*) AS token_rows
FROM auth_tokens WHERE status IS NOT NULL
GROUP BY status, client_id, region
