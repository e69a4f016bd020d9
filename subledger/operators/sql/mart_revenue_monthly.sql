WITH inv AS (
    SELECT CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, upper(plan_id) AS plan_id, customer_id, amount_usd
    FROM billing_events
    WHERE customer_id IS NOT NULL AND event_name = 'invoice_created'
), agg AS (
    SELECT month, plan_id, count(DISTINCT customer_id) AS paying_customers,
           sum(amount_usd) AS revenue_usd, count(amount_usd) AS n,
           CAST(sum(amount_usd) * 100 AS HUGEINT) AS cents
    FROM inv GROUP BY month, plan_id
)
SELECT month, plan_id, CAST(paying_customers AS BIGINT) AS paying_customers,
       CAST(revenue_usd AS DECIMAL(22,2)) AS revenue_usd,
       CAST(CASE WHEN n > 0 THEN CAST((2 * cents + n) // (2 * n) AS DECIMAL(38,0)) / 100 END AS DECIMAL(12,2)) AS arpu_usd
FROM agg
