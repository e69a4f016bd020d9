WITH changes AS (
    SELECT customer_id, event_ts, event_id, nullif(trim(upper(old_plan_id), ' '), '') AS old_plan, nullif(trim(upper(new_plan_id), ' '), '') AS new_plan
    FROM plan_change_events WHERE nullif(trim(new_plan_id, ' '), '') IS NOT NULL),
paid AS (
    SELECT row_number() OVER () AS id, customer_id, event_ts, invoice_id, event_name = 'payment_failed' AS failed
    FROM payment_events WHERE event_name IN ('payment_succeeded', 'payment_failed')),
past AS (
    SELECT id, new_plan AS plan_id FROM paid p JOIN changes c ON c.customer_id = p.customer_id AND c.event_ts <= p.event_ts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY c.event_ts DESC, c.event_id DESC) = 1),
first_change AS (
    SELECT customer_id, old_plan AS plan_id FROM changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) = 1),
subscribed AS (
    SELECT customer_id, nullif(trim(upper(plan_id), ' '), '') AS plan_id FROM billing_events WHERE event_name = 'subscription_created'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts DESC, event_id DESC) = 1),
rows AS (
    SELECT p.*, CASE WHEN past.id IS NOT NULL THEN past.plan_id WHEN f.customer_id IS NOT NULL THEN f.plan_id ELSE s.plan_id END AS plan_id
    FROM paid p LEFT JOIN past ON past.id = p.id LEFT JOIN first_change f ON f.customer_id = p.customer_id
    LEFT JOIN subscribed s ON s.customer_id = p.customer_id)
SELECT CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, plan_id, count(DISTINCT invoice_id) AS invoices,
    count(DISTINCT CASE WHEN failed THEN invoice_id END) AS failed_invoices,
    count(DISTINCT CASE WHEN failed THEN invoice_id END) / count(DISTINCT invoice_id) AS failure_rate
FROM rows GROUP BY ALL
