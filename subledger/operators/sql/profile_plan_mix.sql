WITH c AS (SELECT plan_id, count(*) AS n FROM base_customers WHERE plan_id IS NOT NULL GROUP BY plan_id)
SELECT plan_id, round_even(CAST(n AS DOUBLE) / sum(n) OVER (), 3) AS share FROM c
