WITH e AS (
    SELECT 'billing' AS log, event_ts, ingested_ts FROM billing_events
    UNION ALL SELECT 'payment', event_ts, ingested_ts FROM payment_events
    UNION ALL SELECT 'product', event_ts, ingested_ts FROM product_events
), m AS (SELECT log, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, event_ts, ingested_ts FROM e)
SELECT log, month, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE timezone('UTC', ingested_ts) >= CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS BIGINT)
           AS late_events,
       CAST(count(*) FILTER (WHERE timezone('UTC', ingested_ts) >= CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS DOUBLE)
           / count(*) AS late_share,
       max(CAST(epoch_us(ingested_ts) - epoch_us(event_ts) AS DOUBLE) / 3600000000) AS max_delay_hours
FROM m GROUP BY log, month
