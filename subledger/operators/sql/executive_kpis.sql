WITH inv AS (
    SELECT customer_id, amount_usd FROM billing_events
    WHERE event_name = 'invoice_created' AND customer_id IS NOT NULL
), facts AS (
    SELECT invoice_id,
           max(CASE WHEN event_name = 'payment_failed' THEN 1 ELSE 0 END) AS f,
           max(CASE WHEN event_name IN ('payment_succeeded', 'payment_failed') THEN 1 ELSE 0 END) AS t,
           max(CASE WHEN event_name = 'payment_attempted' THEN attempt_number END) AS ma
    FROM payment_events WHERE invoice_id IS NOT NULL GROUP BY invoice_id
), cust AS (
    SELECT customer_id, max(has_cancel_intent) AS c FROM mart_customer_360 GROUP BY customer_id
)
SELECT (SELECT CAST(sum(amount_usd) AS DECIMAL(22,2)) FROM inv) AS total_revenue_usd,
       (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM inv) AS paying_customers,
       (SELECT CASE WHEN count(*) > 0 THEN CAST(sum(f) AS DOUBLE) / count(*) END FROM facts WHERE t = 1)
           AS payment_failure_rate,
       (SELECT avg(CAST(ma AS DOUBLE)) FROM facts WHERE t = 1) AS avg_payment_attempts,
       (SELECT CASE WHEN count(*) > 0 THEN CAST(sum(c) AS DOUBLE) / count(*) END FROM cust) AS cancel_intent_rate
