SELECT customer_id, country, channel, CAST(signup_date AS VARCHAR) AS signup_date,
       CASE WHEN upper(plan_id) IN ('BASIC', 'PRO', 'TEAM') THEN upper(plan_id)
            WHEN upper(plan_id) IN ('BASIC ', 'PRO ', 'TEAM ') THEN rtrim(upper(plan_id)) ELSE 'BASIC' END AS plan_id,
       CAST(least(greatest(coalesce(team_size, 3), 1), 200) AS INTEGER) AS team_size,
       industry, device_preference,
       CAST(least(greatest(coalesce(engagement_score, 50), 0), 100) AS INTEGER) AS engagement_score,
       round_even(least(greatest(CASE WHEN churn_propensity IS NULL OR isnan(churn_propensity) THEN 0.25
                                      ELSE churn_propensity END, 0.02), 0.75), 4) AS churn_propensity
FROM base_customers
