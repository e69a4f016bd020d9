WITH seen AS (SELECT ingested_ts FROM billing_events UNION ALL SELECT ingested_ts FROM payment_events),
closings AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', timezone('UTC', min(ingested_ts))), date_trunc('month', timezone('UTC', max(ingested_ts))),
                                       INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS DATE) AS closing_date FROM seen),
billed AS (
    SELECT closing_date, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month,
        coalesce(sum(amount_usd), 0) AS revenue_usd, count(DISTINCT customer_id) AS paying_customers
    FROM closings JOIN billing_events ON timezone('UTC', ingested_ts) < closing_date
    WHERE event_name = 'invoice_created' AND customer_id IS NOT NULL GROUP BY ALL),
known AS (SELECT closing_date, p.* FROM closings JOIN payment_events p ON timezone('UTC', ingested_ts) < closing_date WHERE invoice_id IS NOT NULL),
highest AS (SELECT closing_date, invoice_id, max(attempt_number) AS attempt FROM known WHERE event_name = 'payment_attempted' GROUP BY ALL),
ended AS (
    SELECT closing_date, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, invoice_id, bool_or(event_name = 'payment_failed') AS failed
    FROM known WHERE event_name IN ('payment_succeeded', 'payment_failed') GROUP BY ALL),
paid AS (
    SELECT closing_date, month, count(*) AS invoices, count_if(failed) AS failed_invoices, sum(attempt) AS attempts, count(attempt) AS n
    FROM ended LEFT JOIN highest USING (closing_date, invoice_id) GROUP BY ALL)
SELECT closing_date, month, CAST(coalesce(revenue_usd, 0) AS DECIMAL(22, 2)) AS revenue_usd, coalesce(paying_customers, 0) AS paying_customers,
    coalesce(invoices, 0) AS invoices, CAST(coalesce(failed_invoices, 0) AS BIGINT) AS failed_invoices, failed_invoices / invoices AS failure_rate_pct,
    CAST(CASE WHEN n > 0 THEN CAST((200 * attempts + n) // (2 * n) AS DECIMAL(38, 0)) / 100 END AS DECIMAL(10, 2)) AS avg_attempts
FROM billed FULL JOIN paid USING (closing_date, month)
