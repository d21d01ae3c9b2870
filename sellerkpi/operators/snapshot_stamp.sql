-- Stamp for each UTC calendar date of token updates used as a run date.
WITH runs AS (SELECT DISTINCT CAST(timezone('UTC', updated_at) AS DATE) AS as_of FROM auth_tokens),
stamped AS (
  SELECT as_of, CAST(timezone('America/Los_Angeles',
                     timezone('UTC', CAST(as_of AS TIMESTAMP))) AS DATE) AS day
  FROM runs)
SELECT as_of, CAST(year(day) AS BIGINT) AS year, CAST(month(day) AS BIGINT) AS month,
       day AS date
FROM stamped
