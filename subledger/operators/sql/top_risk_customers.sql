WITH s AS (SELECT * FROM {{customer_risk_segments}}),
c AS (
    SELECT customer_id, count(*) FILTER (WHERE segment = 'high') AS high_months,
           sum(failed_invoices) AS failed_events, count(*) FILTER (WHERE has_cancel_intent = 1) AS cancel_months
    FROM s GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY high_months DESC, failed_events DESC, cancel_months DESC,
                               customer_id NULLS LAST) AS INTEGER) AS rank,
       customer_id, CAST(high_months AS BIGINT) AS high_months, CAST(failed_events AS BIGINT) AS failed_events,
       CAST(cancel_months AS BIGINT) AS cancel_months
FROM c ORDER BY rank LIMIT 20
