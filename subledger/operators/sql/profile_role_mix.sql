WITH c AS (SELECT user_role, count(*) AS n FROM base_users WHERE user_role IS NOT NULL GROUP BY user_role)
SELECT user_role, CAST(n AS DOUBLE) / sum(n) OVER () AS share FROM c
