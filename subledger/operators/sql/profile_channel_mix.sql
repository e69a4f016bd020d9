WITH c AS (SELECT channel, count(*) AS n FROM base_customers WHERE channel IS NOT NULL GROUP BY channel)
SELECT channel, round_even(CAST(n AS DOUBLE) / sum(n) OVER (), 3) AS share FROM c
