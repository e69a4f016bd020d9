SELECT month, CAST(count(*) AS BIGINT) AS active_customers, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(feature_actions) AS BIGINT) AS feature_actions
FROM mart_engagement GROUP BY month
