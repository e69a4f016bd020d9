SELECT plan_id, CAST(sum(invoices) AS BIGINT) AS invoices, CAST(sum(failed_invoices) AS BIGINT) AS failed_invoices,
       CASE WHEN sum(invoices) > 0 THEN CAST(sum(failed_invoices) AS DOUBLE) / sum(invoices) END AS failure_rate
FROM mart_payment_reliability_plan_monthly GROUP BY plan_id
