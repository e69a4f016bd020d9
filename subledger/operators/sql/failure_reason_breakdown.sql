WITH r AS (SELECT failure_reason, sum(failed_invoices) AS n FROM mart_failure_reason_monthly GROUP BY failure_reason)
SELECT failure_reason, CAST(n AS BIGINT) AS failed_invoices, CAST(n AS DOUBLE) / sum(n) OVER () AS failure_share
FROM r
