WITH m AS (SELECT * FROM {{mart_revenue_monthly}}),
t AS (SELECT *, sum(revenue_usd) OVER (PARTITION BY month) AS total FROM m)
SELECT month, plan_id, revenue_usd, CAST(total AS DECIMAL(22,2)) AS month_revenue_usd,
       CASE WHEN total <> 0 THEN CAST(revenue_usd AS DOUBLE) / CAST(total AS DOUBLE) END AS plan_share
FROM t
