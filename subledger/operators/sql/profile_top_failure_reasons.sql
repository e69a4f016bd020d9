WITH c AS (
    SELECT failure_reason, count(*) AS n FROM base_invoices_payments
    WHERE final_status = 'failed' AND failure_reason IS NOT NULL GROUP BY failure_reason
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, failure_reason) AS INTEGER) AS rank, failure_reason,
       CAST(n AS BIGINT) AS invoices
FROM c ORDER BY rank LIMIT 10
