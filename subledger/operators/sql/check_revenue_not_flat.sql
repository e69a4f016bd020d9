SELECT plan_id, CAST(count(DISTINCT revenue_usd) AS BIGINT) AS distinct_revenues
FROM {{mart_revenue_monthly}} GROUP BY plan_id HAVING count(DISTINCT revenue_usd) <= 1
