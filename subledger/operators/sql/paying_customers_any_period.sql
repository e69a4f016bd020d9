WITH billed AS (
    SELECT CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, upper(plan_id) AS plan_id, customer_id
    FROM billing_events WHERE event_name = 'invoice_created' AND customer_id IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM billed),
periods AS (SELECT a.month AS from_month, b.month AS to_month FROM months a JOIN months b ON a.month <= b.month)
SELECT from_month, to_month, false AS all_plans, plan_id, count(DISTINCT customer_id) AS paying_customers
FROM periods JOIN billed ON month BETWEEN from_month AND to_month GROUP BY ALL
UNION ALL
SELECT from_month, to_month, true, NULL, count(DISTINCT customer_id)
FROM periods JOIN billed ON month BETWEEN from_month AND to_month GROUP BY ALL
