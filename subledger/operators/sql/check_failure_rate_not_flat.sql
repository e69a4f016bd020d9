SELECT plan_id, CAST(count(DISTINCT failure_rate_pct) AS BIGINT) AS distinct_rates
FROM mart_payment_reliability_plan_monthly GROUP BY plan_id HAVING count(DISTINCT failure_rate_pct) <= 1
