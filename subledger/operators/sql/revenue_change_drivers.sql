WITH billed AS (
    SELECT customer_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, coalesce(sum(amount_usd), 0) AS usd
    FROM billing_events WHERE event_name = 'invoice_created' GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM billed),
pairs AS (
    SELECT m.month, c.customer_id, now.usd AS now, old.usd AS old,
        EXISTS (SELECT 1 FROM billed e WHERE e.customer_id = c.customer_id AND e.month < m.month) AS known
    FROM months m CROSS JOIN (SELECT DISTINCT customer_id FROM billed) c
    LEFT JOIN billed now ON now.customer_id = c.customer_id AND now.month = m.month
    LEFT JOIN billed old ON old.customer_id = c.customer_id AND old.month = m.month - INTERVAL 1 MONTH)
SELECT month,
    CAST(coalesce(sum(now), 0) AS DECIMAL(22, 2)) AS revenue_usd,
    CAST(coalesce(sum(now) FILTER (NOT known), 0) AS DECIMAL(22, 2)) AS new_usd,
    CAST(coalesce(sum(now) FILTER (known AND old IS NULL), 0) AS DECIMAL(22, 2)) AS returning_usd,
    CAST(coalesce(sum(now - old) FILTER (now > old), 0) AS DECIMAL(22, 2)) AS growing_usd,
    CAST(coalesce(sum(now - old) FILTER (now < old), 0) AS DECIMAL(22, 2)) AS shrinking_usd,
    CAST(coalesce(-sum(old) FILTER (now IS NULL), 0) AS DECIMAL(22, 2)) AS lost_usd
FROM pairs GROUP BY month
