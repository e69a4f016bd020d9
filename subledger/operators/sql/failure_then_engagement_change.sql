WITH m AS (SELECT * FROM mart_customer_360)
SELECT a.month, a.customer_id, a.failed_invoices, a.sessions,
       CAST(coalesce(b.sessions, 0) AS BIGINT) AS sessions_next_month,
       CAST(coalesce(b.sessions, 0) - a.sessions AS BIGINT) AS session_change
FROM m a LEFT JOIN m b ON a.customer_id = b.customer_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
WHERE a.failed_invoices > 0
