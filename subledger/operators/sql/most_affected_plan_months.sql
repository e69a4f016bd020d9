SELECT CAST(row_number() OVER (ORDER BY failure_rate_pct DESC NULLS LAST, failed_invoices DESC NULLS LAST,
                               month NULLS LAST, plan_id NULLS LAST) AS INTEGER) AS rank,
       month, plan_id, invoices, failed_invoices, failure_rate_pct
FROM mart_payment_reliability_plan_monthly
ORDER BY rank LIMIT 10
