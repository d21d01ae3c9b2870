-- Per stored (status, region) cell: rows, rows with auth, distinct clients, NULL-client rows.
SELECT status, region, count(*) AS token_rows, count(auth_token) AS tokens_with_auth,
       count(DISTINCT client_id) AS holders,
       count(*) FILTER (WHERE client_id IS NULL) AS null_client_rows
FROM auth_tokens GROUP BY status, region
