SELECT month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE has_cancel_intent = 1) AS BIGINT) AS with_cancel_intent,
       CAST(count(*) FILTER (WHERE has_cancel_intent = 1) AS DOUBLE) / count(*) AS cancel_intent_rate
FROM mart_customer_360 GROUP BY month
